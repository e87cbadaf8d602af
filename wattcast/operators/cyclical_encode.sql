-- uses: forecast_features
-- Sine and cosine of the UTC hour of day.
SELECT country_code, hourly, sin(2 * pi() * hour(hourly) / 24) AS hour_sin,
       cos(2 * pi() * hour(hourly) / 24) AS hour_cos
FROM forecast_features
