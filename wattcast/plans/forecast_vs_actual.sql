-- uses: predictions, actuals
-- The linear model against the actuals from 30 November 18:00 to 31 December 2024 18:00, full outer pairing.
WITH p AS (SELECT * FROM predictions WHERE model = 'linear' AND alpha IS NULL
             AND hourly >= TIMESTAMP '2024-11-30 18:00:00' AND hourly < TIMESTAMP '2024-12-31 18:00:00'),
a AS (SELECT * FROM actuals WHERE hourly >= TIMESTAMP '2024-11-30 18:00:00' AND hourly < TIMESTAMP '2024-12-31 18:00:00')
SELECT coalesce(a.country_code, p.country_code) AS country_code, coalesce(a.hourly, p.hourly) AS hourly,
       coalesce(a.target, p.target) AS target, a.actual, p.prediction
FROM a FULL OUTER JOIN p ON a.country_code = p.country_code AND a.hourly = p.hourly AND a.target = p.target
