-- uses: weather_ingest
-- Unweighted mean of six weather variables across a zone's sites per UTC hour.
SELECT date_trunc('hour', time_stamp) AS hourly, country_code,
       avg(temperature_2m) AS avg_temperature_2m, avg(shortwave_radiation) AS avg_shortwave_radiation,
       avg(diffuse_radiation) AS avg_diffuse_radiation, avg(wind_speed_10m) AS avg_wind_speed_10m,
       avg(cloud_cover) AS avg_cloud_cover, avg(wind_speed_10m_off) AS avg_wind_speed_10m_off
FROM weather_ingest GROUP BY 1, 2
