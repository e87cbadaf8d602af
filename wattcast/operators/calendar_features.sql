-- uses: forecast_features
-- Cyclical month, day-of-year and hour features.
SELECT country_code, hourly,
       sin(2 * pi() * month(hourly) / 12) AS months_sin, cos(2 * pi() * month(hourly) / 12) AS months_cos,
       sin(2 * pi() * dayofyear(hourly) / dayofyear(make_date(year(hourly), 12, 31))) AS day_of_year_sin,
       cos(2 * pi() * dayofyear(hourly) / dayofyear(make_date(year(hourly), 12, 31))) AS day_of_year_cos,
       sin(2 * pi() * hour(hourly) / 24) AS hour_sin, cos(2 * pi() * hour(hourly) / 24) AS hour_cos
FROM forecast_features
