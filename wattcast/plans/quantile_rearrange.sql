-- uses: predictions
-- The k-th smallest prediction of a group handed to its k-th smallest level.
WITH q AS (
    SELECT *, row_number() OVER (PARTITION BY model, country_code, hourly, target ORDER BY alpha) AS ra,
              row_number() OVER (PARTITION BY model, country_code, hourly, target
                                 ORDER BY prediction ASC NULLS LAST) AS rp
    FROM predictions WHERE alpha IS NOT NULL)
SELECT x.model, x.country_code, x.hourly, x.target, x.alpha, x.prediction AS prediction_raw,
       y.prediction AS prediction
FROM q x JOIN q y ON y.model = x.model AND y.country_code = x.country_code AND y.hourly = x.hourly
                 AND y.target = x.target AND y.rp = x.ra
