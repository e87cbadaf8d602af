-- uses: model_rows
-- The scaling statistics fitted on the training years.
SELECT 'months_sin' AS "column", count(months_sin) AS n, avg(months_sin) AS mean,
       CASE WHEN count(months_sin) = 0 THEN NULL WHEN min(months_sin) = max(months_sin) THEN 1.0 ELSE stddev_pop(months_sin) END AS scale
FROM model_rows WHERE split = 'train'
UNION ALL
SELECT 'months_cos' AS "column", count(months_cos) AS n, avg(months_cos) AS mean,
       CASE WHEN count(months_cos) = 0 THEN NULL WHEN min(months_cos) = max(months_cos) THEN 1.0 ELSE stddev_pop(months_cos) END AS scale
FROM model_rows WHERE split = 'train'
UNION ALL
SELECT 'day_of_year_sin' AS "column", count(day_of_year_sin) AS n, avg(day_of_year_sin) AS mean,
       CASE WHEN count(day_of_year_sin) = 0 THEN NULL WHEN min(day_of_year_sin) = max(day_of_year_sin) THEN 1.0 ELSE stddev_pop(day_of_year_sin) END AS scale
FROM model_rows WHERE split = 'train'
UNION ALL
SELECT 'day_of_year_cos' AS "column", count(day_of_year_cos) AS n, avg(day_of_year_cos) AS mean,
       CASE WHEN count(day_of_year_cos) = 0 THEN NULL WHEN min(day_of_year_cos) = max(day_of_year_cos) THEN 1.0 ELSE stddev_pop(day_of_year_cos) END AS scale
FROM model_rows WHERE split = 'train'
UNION ALL
SELECT 'hour_sin' AS "column", count(hour_sin) AS n, avg(hour_sin) AS mean,
       CASE WHEN count(hour_sin) = 0 THEN NULL WHEN min(hour_sin) = max(hour_sin) THEN 1.0 ELSE stddev_pop(hour_sin) END AS scale
FROM model_rows WHERE split = 'train'
UNION ALL
SELECT 'hour_cos' AS "column", count(hour_cos) AS n, avg(hour_cos) AS mean,
       CASE WHEN count(hour_cos) = 0 THEN NULL WHEN min(hour_cos) = max(hour_cos) THEN 1.0 ELSE stddev_pop(hour_cos) END AS scale
FROM model_rows WHERE split = 'train'
UNION ALL
SELECT 'avg_shortwave_radiation' AS "column", count(avg_shortwave_radiation) AS n, avg(avg_shortwave_radiation) AS mean,
       CASE WHEN count(avg_shortwave_radiation) = 0 THEN NULL WHEN min(avg_shortwave_radiation) = max(avg_shortwave_radiation) THEN 1.0 ELSE stddev_pop(avg_shortwave_radiation) END AS scale
FROM model_rows WHERE split = 'train'
UNION ALL
SELECT 'avg_wind_speed_10m' AS "column", count(avg_wind_speed_10m) AS n, avg(avg_wind_speed_10m) AS mean,
       CASE WHEN count(avg_wind_speed_10m) = 0 THEN NULL WHEN min(avg_wind_speed_10m) = max(avg_wind_speed_10m) THEN 1.0 ELSE stddev_pop(avg_wind_speed_10m) END AS scale
FROM model_rows WHERE split = 'train'
UNION ALL
SELECT 'avg_cloud_cover' AS "column", count(avg_cloud_cover) AS n, avg(avg_cloud_cover) AS mean,
       CASE WHEN count(avg_cloud_cover) = 0 THEN NULL WHEN min(avg_cloud_cover) = max(avg_cloud_cover) THEN 1.0 ELSE stddev_pop(avg_cloud_cover) END AS scale
FROM model_rows WHERE split = 'train'
UNION ALL
SELECT 'avg_temperature_2m' AS "column", count(avg_temperature_2m) AS n, avg(avg_temperature_2m) AS mean,
       CASE WHEN count(avg_temperature_2m) = 0 THEN NULL WHEN min(avg_temperature_2m) = max(avg_temperature_2m) THEN 1.0 ELSE stddev_pop(avg_temperature_2m) END AS scale
FROM model_rows WHERE split = 'train'
UNION ALL
SELECT 'avg_diffuse_radiation' AS "column", count(avg_diffuse_radiation) AS n, avg(avg_diffuse_radiation) AS mean,
       CASE WHEN count(avg_diffuse_radiation) = 0 THEN NULL WHEN min(avg_diffuse_radiation) = max(avg_diffuse_radiation) THEN 1.0 ELSE stddev_pop(avg_diffuse_radiation) END AS scale
FROM model_rows WHERE split = 'train'
UNION ALL
SELECT 'avg_wind_speed_10m_off' AS "column", count(avg_wind_speed_10m_off) AS n, avg(avg_wind_speed_10m_off) AS mean,
       CASE WHEN count(avg_wind_speed_10m_off) = 0 THEN NULL WHEN min(avg_wind_speed_10m_off) = max(avg_wind_speed_10m_off) THEN 1.0 ELSE stddev_pop(avg_wind_speed_10m_off) END AS scale
FROM model_rows WHERE split = 'train'
UNION ALL
SELECT 'solar_generation' AS "column", count(t_solar_generation) AS n, avg(t_solar_generation) AS mean,
       CASE WHEN count(t_solar_generation) = 0 THEN NULL WHEN min(t_solar_generation) = max(t_solar_generation) THEN 1.0 ELSE stddev_pop(t_solar_generation) END AS scale
FROM model_rows WHERE split = 'train'
UNION ALL
SELECT 'wind_generation_on' AS "column", count(t_wind_generation_on) AS n, avg(t_wind_generation_on) AS mean,
       CASE WHEN count(t_wind_generation_on) = 0 THEN NULL WHEN min(t_wind_generation_on) = max(t_wind_generation_on) THEN 1.0 ELSE stddev_pop(t_wind_generation_on) END AS scale
FROM model_rows WHERE split = 'train'
UNION ALL
SELECT 'wind_generation_off' AS "column", count(t_wind_generation_off) AS n, avg(t_wind_generation_off) AS mean,
       CASE WHEN count(t_wind_generation_off) = 0 THEN NULL WHEN min(t_wind_generation_off) = max(t_wind_generation_off) THEN 1.0 ELSE stddev_pop(t_wind_generation_off) END AS scale
FROM model_rows WHERE split = 'train'
UNION ALL
SELECT 'renewable_total_capacity_factor' AS "column", count(t_renewable_total_capacity_factor) AS n, avg(t_renewable_total_capacity_factor) AS mean,
       CASE WHEN count(t_renewable_total_capacity_factor) = 0 THEN NULL WHEN min(t_renewable_total_capacity_factor) = max(t_renewable_total_capacity_factor) THEN 1.0 ELSE stddev_pop(t_renewable_total_capacity_factor) END AS scale
FROM model_rows WHERE split = 'train'
