-- uses: predictions
-- Groups whose quantiles are out of order, missing or incomplete, per model.
WITH q AS (SELECT *, lead(prediction) OVER (PARTITION BY model, country_code, hourly, target ORDER BY alpha) AS nxt
           FROM predictions WHERE alpha IS NOT NULL),
levels AS (SELECT model, count(DISTINCT alpha) AS n_levels FROM q GROUP BY model),
g AS (SELECT model, country_code, hourly, target,
             bool_or(coalesce(prediction > nxt, false)) OR bool_or(prediction IS NULL OR (prediction::VARCHAR = 'nan'))
             AS bad, count(DISTINCT alpha) AS n_alpha
      FROM q GROUP BY ALL)
SELECT g.model, count(*) AS n_groups, count(*) FILTER (WHERE bad OR n_alpha < n_levels) AS n_crossing,
       count(*) FILTER (WHERE bad OR n_alpha < n_levels) > 0 AS crossing_detected
FROM g JOIN levels l ON l.model = g.model GROUP BY g.model
