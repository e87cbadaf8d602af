-- uses: forecast_features
-- The materialised feature table with its UTC year.
SELECT *, CAST(year(hourly) AS INTEGER) AS year FROM forecast_features
