-- uses: point_pairs, actuals
-- RMSE of each point model and of day-ahead persistence over the same pairs, and the skill.
WITH p AS (
    SELECT x.model, x.target, x.actual, x.prediction, a.actual AS persisted
    FROM point_pairs x JOIN actuals a
      ON a.country_code = x.country_code AND a.target = x.target AND a.hourly + INTERVAL 24 HOUR = x.hourly
    WHERE x.actual IS NOT NULL AND a.actual IS NOT NULL),
s AS (
    SELECT model, target, count(*) AS n, sqrt(avg((actual - prediction) ^ 2)) AS rmse,
           sqrt(avg((actual - persisted) ^ 2)) AS rmse_persistence
    FROM p GROUP BY model, target)
SELECT *, 1 - rmse / nullif(rmse_persistence, 0) AS skill FROM s
