-- uses: point_pairs
-- Actual minus predicted.
SELECT model, country_code, hourly, target, actual, prediction, actual - prediction AS residual
FROM point_pairs
