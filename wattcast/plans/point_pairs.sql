-- uses: predictions, actuals
-- Point predictions paired with the actual of the same zone, hour and target.
SELECT p.model, p.country_code, p.hourly, p.target, a.actual, p.prediction
FROM predictions p JOIN actuals a
  ON a.country_code = p.country_code AND a.hourly = p.hourly AND a.target = p.target
WHERE p.alpha IS NULL
