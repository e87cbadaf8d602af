-- uses: ledger_with_actuals
-- Share of actual renewable totals inside each ledger model's 10-90% band, per zone.
WITH t AS (
    SELECT model, country_code, quantile_10, quantile_50, quantile_90,
           solar_generation_actual + wind_generation_off_actual + wind_generation_on_actual AS total
    FROM ledger_with_actuals)
SELECT model, country_code, count(*) AS n,
       avg(CASE WHEN quantile_10 <= total AND total <= quantile_90 THEN 1.0 ELSE 0.0 END) AS coverage,
       CAST(0.8 AS DOUBLE) AS nominal, avg(quantile_90 - quantile_10) AS mean_width_mw
FROM t
WHERE total IS NOT NULL AND quantile_10 IS NOT NULL AND quantile_50 IS NOT NULL
  AND quantile_90 IS NOT NULL AND quantile_10 <= quantile_90
GROUP BY model, country_code
