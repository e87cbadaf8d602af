-- uses: quantile_rearrange, actuals
-- 80% bands of the later half of the hours, adjusted by the margin that the earlier half needs.
WITH b AS (
    SELECT model, country_code, hourly, target,
           max(prediction) FILTER (WHERE abs(alpha - 0.1) < 1e-9) AS q_low,
           max(prediction) FILTER (WHERE abs(alpha - 0.9) < 1e-9) AS q_high
    FROM quantile_rearrange GROUP BY ALL),
p AS (
    SELECT b.*, a.actual, dense_rank() OVER (PARTITION BY model, b.target ORDER BY b.hourly) AS place
    FROM b JOIN actuals a ON a.country_code = b.country_code AND a.hourly = b.hourly AND a.target = b.target
    WHERE a.actual IS NOT NULL AND q_low IS NOT NULL AND q_high IS NOT NULL),
h AS (SELECT *, max(place) OVER (PARTITION BY model, target) // 2 AS half FROM p),
s AS (
    SELECT model, target, list_sort(list(greatest(q_low - actual, actual - q_high))) AS scores
    FROM h WHERE place <= half GROUP BY model, target),
m AS (SELECT model, target, scores[(4 * (len(scores) + 1) + 4) // 5] AS margin FROM s)
SELECT h.model, h.country_code, h.hourly, h.target, h.actual, h.q_low, h.q_high, m.margin,
       q_low - margin AS lower, q_high + margin AS upper, q_low - margin <= actual AND actual <= q_high + margin AS covered
FROM h LEFT JOIN m ON m.model = h.model AND m.target = h.target WHERE place > half
