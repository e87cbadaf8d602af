-- uses: model_rows, scaler_row
-- Scaled features for every split; targets scaled for train and valid, raw for test.
SELECT r.country_code, r.hourly, r.split, [(months_sin - m_months_sin) / s_months_sin, (months_cos - m_months_cos) / s_months_cos, (day_of_year_sin - m_day_of_year_sin) / s_day_of_year_sin, (day_of_year_cos - m_day_of_year_cos) / s_day_of_year_cos, (hour_sin - m_hour_sin) / s_hour_sin, (hour_cos - m_hour_cos) / s_hour_cos, (avg_shortwave_radiation - m_avg_shortwave_radiation) / s_avg_shortwave_radiation, (avg_wind_speed_10m - m_avg_wind_speed_10m) / s_avg_wind_speed_10m, (avg_cloud_cover - m_avg_cloud_cover) / s_avg_cloud_cover, (avg_temperature_2m - m_avg_temperature_2m) / s_avg_temperature_2m, (avg_diffuse_radiation - m_avg_diffuse_radiation) / s_avg_diffuse_radiation, (avg_wind_speed_10m_off - m_avg_wind_speed_10m_off) / s_avg_wind_speed_10m_off] AS features,
       CASE WHEN r.split = 'test' THEN [t_solar_generation, t_wind_generation_on, t_wind_generation_off, t_renewable_total_capacity_factor] ELSE [(t_solar_generation - m_t_solar_generation) / s_t_solar_generation, (t_wind_generation_on - m_t_wind_generation_on) / s_t_wind_generation_on, (t_wind_generation_off - m_t_wind_generation_off) / s_t_wind_generation_off, (t_renewable_total_capacity_factor - m_t_renewable_total_capacity_factor) / s_t_renewable_total_capacity_factor] END AS targets
FROM model_rows r, scaler_row s
