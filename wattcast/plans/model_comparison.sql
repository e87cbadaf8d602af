-- uses: predictions, actuals
-- Five models' point forecasts next to the actuals from 30 November 18:00 to 31 December 2024 18:00.
WITH p AS (SELECT * FROM predictions WHERE alpha IS NULL
             AND hourly >= TIMESTAMP '2024-11-30 18:00:00' AND hourly < TIMESTAMP '2024-12-31 18:00:00'),
a AS (SELECT * FROM actuals WHERE hourly >= TIMESTAMP '2024-11-30 18:00:00' AND hourly < TIMESTAMP '2024-12-31 18:00:00'),
k AS (SELECT country_code, hourly, target FROM a
      UNION SELECT country_code, hourly, target FROM p
            WHERE model IN ('linear', 'random_forest', 'gradient_boosting', 'mlp', 'transformer'))
SELECT k.country_code, k.hourly, k.target, a.actual,
       (SELECT max(prediction) FROM p WHERE p.model = 'linear' AND p.country_code = k.country_code AND p.hourly = k.hourly AND p.target = k.target) AS linear,
       (SELECT max(prediction) FROM p WHERE p.model = 'random_forest' AND p.country_code = k.country_code AND p.hourly = k.hourly AND p.target = k.target) AS random_forest,
       (SELECT max(prediction) FROM p WHERE p.model = 'gradient_boosting' AND p.country_code = k.country_code AND p.hourly = k.hourly AND p.target = k.target) AS gradient_boosting,
       (SELECT max(prediction) FROM p WHERE p.model = 'mlp' AND p.country_code = k.country_code AND p.hourly = k.hourly AND p.target = k.target) AS mlp,
       (SELECT max(prediction) FROM p WHERE p.model = 'transformer' AND p.country_code = k.country_code AND p.hourly = k.hourly AND p.target = k.target) AS transformer
FROM k LEFT JOIN a ON a.country_code = k.country_code AND a.hourly = k.hourly AND a.target = k.target
