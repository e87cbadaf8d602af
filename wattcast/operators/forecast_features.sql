-- uses: weather_generation, grid_balance
-- The hourly model input view.
SELECT w.hourly, w.country_code, b.net_balance, w.avg_temperature_2m, w.avg_shortwave_radiation,
       w.avg_diffuse_radiation, w.avg_wind_speed_10m, w.avg_cloud_cover, w.avg_wind_speed_10m_off,
       w.solar_generation, w.wind_generation_off, w.wind_generation_on,
       (w.solar_generation + w.wind_generation_off + w.wind_generation_on) / nullif(b.avg_load_mw, 0)
           AS renewable_share_percent
FROM weather_generation w JOIN grid_balance b ON b.country_code = w.country_code AND b.hourly = w.hourly
