-- uses: quantile_rearrange, actuals
-- Share of actuals inside the rearranged 10-90% band per model and target.
WITH b AS (
    SELECT model, country_code, hourly, target,
           max(prediction) FILTER (WHERE abs(alpha - 0.1) < 1e-9) AS lo,
           max(prediction) FILTER (WHERE abs(alpha - 0.5) < 1e-9) AS mid,
           max(prediction) FILTER (WHERE abs(alpha - 0.9) < 1e-9) AS hi
    FROM quantile_rearrange GROUP BY ALL)
SELECT b.model, b.target, count(*) AS n,
       avg(CASE WHEN b.lo <= a.actual AND a.actual <= b.hi THEN 1.0 ELSE 0.0 END) AS coverage,
       CAST(0.8 AS DOUBLE) AS nominal,
       avg(CASE WHEN b.mid IS NULL THEN NULL WHEN a.actual < b.mid THEN 1.0 ELSE 0.0 END) AS below_median
FROM b JOIN actuals a ON a.country_code = b.country_code AND a.hourly = b.hourly AND a.target = b.target
WHERE a.actual IS NOT NULL AND b.lo IS NOT NULL AND b.hi IS NOT NULL
GROUP BY b.model, b.target
