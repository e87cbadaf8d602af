-- uses: hourly_weather, generation_normalize
-- Site-averaged weather next to on-the-hour generation.
SELECT w.hourly, w.country_code, w.avg_temperature_2m, w.avg_shortwave_radiation,
       w.avg_diffuse_radiation, w.avg_wind_speed_10m, w.avg_cloud_cover, w.avg_wind_speed_10m_off,
       g.solar_generation, g.wind_generation_off, g.wind_generation_on
FROM hourly_weather w JOIN generation_normalize g
  ON g.country_code = w.country_code AND g.time_stamp = w.hourly
