-- uses: residuals
-- Difference in squared error of each pair of models, tested with covariances of up to 23 hours.
WITH d AS (
    SELECT a.target, a.model AS model_a, b.model AS model_b, a.hourly, avg(a.residual ^ 2 - b.residual ^ 2) AS d
    FROM residuals a JOIN residuals b ON a.country_code = b.country_code AND a.hourly = b.hourly AND a.target = b.target AND a.model < b.model
    WHERE a.residual IS NOT NULL AND b.residual IS NOT NULL GROUP BY ALL),
m AS (SELECT target, model_a, model_b, count(*) AS n_hours, avg(d) AS mean_diff, min(d) = max(d) AS constant FROM d GROUP BY ALL),
c AS (SELECT d.*, d.d - m.mean_diff AS off FROM d JOIN m USING (target, model_a, model_b)),
v AS (
    SELECT x.target, x.model_a, x.model_b,
           sum(x.off * y.off * CASE WHEN x.hourly = y.hourly THEN 1 ELSE 2 * (1 - date_diff('hour', x.hourly, y.hourly) / 24.0) END) AS total
    FROM c x JOIN c y ON x.target = y.target AND x.model_a = y.model_a AND x.model_b = y.model_b
         AND y.hourly >= x.hourly AND y.hourly < x.hourly + INTERVAL 24 HOUR GROUP BY ALL),
t AS (
    SELECT target, model_a, model_b, n_hours, mean_diff,
           CASE WHEN NOT constant AND total > 0 THEN mean_diff / sqrt(total / n_hours / n_hours) END AS z
    FROM m JOIN v USING (target, model_a, model_b))
SELECT *, CASE WHEN z < -1.96 THEN model_a WHEN z > 1.96 THEN model_b END AS better FROM t
