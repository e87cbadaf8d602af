-- uses: predictions, actuals
-- Mean pinball loss per quantile model and level.
SELECT p.model, p.alpha, count(*) AS n,
       avg(greatest(p.alpha * (a.actual - p.prediction), (p.alpha - 1) * (a.actual - p.prediction))) AS pinball
FROM predictions p JOIN actuals a
  ON a.country_code = p.country_code AND a.hourly = p.hourly AND a.target = p.target
WHERE p.alpha IS NOT NULL AND a.actual IS NOT NULL
GROUP BY p.model, p.alpha
