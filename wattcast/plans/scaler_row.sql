-- uses: model_rows
-- The training statistics as one row.
SELECT avg(months_sin) AS m_months_sin, CASE WHEN count(months_sin) = 0 THEN NULL WHEN min(months_sin) = max(months_sin) THEN 1.0 ELSE stddev_pop(months_sin) END AS s_months_sin,
       avg(months_cos) AS m_months_cos, CASE WHEN count(months_cos) = 0 THEN NULL WHEN min(months_cos) = max(months_cos) THEN 1.0 ELSE stddev_pop(months_cos) END AS s_months_cos,
       avg(day_of_year_sin) AS m_day_of_year_sin, CASE WHEN count(day_of_year_sin) = 0 THEN NULL WHEN min(day_of_year_sin) = max(day_of_year_sin) THEN 1.0 ELSE stddev_pop(day_of_year_sin) END AS s_day_of_year_sin,
       avg(day_of_year_cos) AS m_day_of_year_cos, CASE WHEN count(day_of_year_cos) = 0 THEN NULL WHEN min(day_of_year_cos) = max(day_of_year_cos) THEN 1.0 ELSE stddev_pop(day_of_year_cos) END AS s_day_of_year_cos,
       avg(hour_sin) AS m_hour_sin, CASE WHEN count(hour_sin) = 0 THEN NULL WHEN min(hour_sin) = max(hour_sin) THEN 1.0 ELSE stddev_pop(hour_sin) END AS s_hour_sin,
       avg(hour_cos) AS m_hour_cos, CASE WHEN count(hour_cos) = 0 THEN NULL WHEN min(hour_cos) = max(hour_cos) THEN 1.0 ELSE stddev_pop(hour_cos) END AS s_hour_cos,
       avg(avg_shortwave_radiation) AS m_avg_shortwave_radiation, CASE WHEN count(avg_shortwave_radiation) = 0 THEN NULL WHEN min(avg_shortwave_radiation) = max(avg_shortwave_radiation) THEN 1.0 ELSE stddev_pop(avg_shortwave_radiation) END AS s_avg_shortwave_radiation,
       avg(avg_wind_speed_10m) AS m_avg_wind_speed_10m, CASE WHEN count(avg_wind_speed_10m) = 0 THEN NULL WHEN min(avg_wind_speed_10m) = max(avg_wind_speed_10m) THEN 1.0 ELSE stddev_pop(avg_wind_speed_10m) END AS s_avg_wind_speed_10m,
       avg(avg_cloud_cover) AS m_avg_cloud_cover, CASE WHEN count(avg_cloud_cover) = 0 THEN NULL WHEN min(avg_cloud_cover) = max(avg_cloud_cover) THEN 1.0 ELSE stddev_pop(avg_cloud_cover) END AS s_avg_cloud_cover,
       avg(avg_temperature_2m) AS m_avg_temperature_2m, CASE WHEN count(avg_temperature_2m) = 0 THEN NULL WHEN min(avg_temperature_2m) = max(avg_temperature_2m) THEN 1.0 ELSE stddev_pop(avg_temperature_2m) END AS s_avg_temperature_2m,
       avg(avg_diffuse_radiation) AS m_avg_diffuse_radiation, CASE WHEN count(avg_diffuse_radiation) = 0 THEN NULL WHEN min(avg_diffuse_radiation) = max(avg_diffuse_radiation) THEN 1.0 ELSE stddev_pop(avg_diffuse_radiation) END AS s_avg_diffuse_radiation,
       avg(avg_wind_speed_10m_off) AS m_avg_wind_speed_10m_off, CASE WHEN count(avg_wind_speed_10m_off) = 0 THEN NULL WHEN min(avg_wind_speed_10m_off) = max(avg_wind_speed_10m_off) THEN 1.0 ELSE stddev_pop(avg_wind_speed_10m_off) END AS s_avg_wind_speed_10m_off,
       avg(t_solar_generation) AS m_t_solar_generation, CASE WHEN count(t_solar_generation) = 0 THEN NULL WHEN min(t_solar_generation) = max(t_solar_generation) THEN 1.0 ELSE stddev_pop(t_solar_generation) END AS s_t_solar_generation,
       avg(t_wind_generation_on) AS m_t_wind_generation_on, CASE WHEN count(t_wind_generation_on) = 0 THEN NULL WHEN min(t_wind_generation_on) = max(t_wind_generation_on) THEN 1.0 ELSE stddev_pop(t_wind_generation_on) END AS s_t_wind_generation_on,
       avg(t_wind_generation_off) AS m_t_wind_generation_off, CASE WHEN count(t_wind_generation_off) = 0 THEN NULL WHEN min(t_wind_generation_off) = max(t_wind_generation_off) THEN 1.0 ELSE stddev_pop(t_wind_generation_off) END AS s_t_wind_generation_off,
       avg(t_renewable_total_capacity_factor) AS m_t_renewable_total_capacity_factor, CASE WHEN count(t_renewable_total_capacity_factor) = 0 THEN NULL WHEN min(t_renewable_total_capacity_factor) = max(t_renewable_total_capacity_factor) THEN 1.0 ELSE stddev_pop(t_renewable_total_capacity_factor) END AS s_t_renewable_total_capacity_factor
FROM model_rows WHERE split = 'train'
