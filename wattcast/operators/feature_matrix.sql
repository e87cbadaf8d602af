-- uses: forecast_features
-- The twelve model inputs per zone and hour, in model order.
SELECT country_code, hourly,
       [sin(2 * pi() * month(hourly) / 12), cos(2 * pi() * month(hourly) / 12),
        sin(2 * pi() * dayofyear(hourly) / dayofyear(make_date(year(hourly), 12, 31))),
        cos(2 * pi() * dayofyear(hourly) / dayofyear(make_date(year(hourly), 12, 31))),
        sin(2 * pi() * hour(hourly) / 24), cos(2 * pi() * hour(hourly) / 24),
        avg_shortwave_radiation, avg_wind_speed_10m, avg_cloud_cover, avg_temperature_2m,
        avg_diffuse_radiation, avg_wind_speed_10m_off] AS features
FROM forecast_features
