-- uses: weather_shred_landed
-- The weather table: one row per site and hour, the latest response (then larger id) wins.
WITH tagged AS (
    SELECT s.*, w.country_code, coalesce(w.offshore, false) AS off
    FROM weather_shred_landed s JOIN weather_sites w ON w.loc = s.loc),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY loc, time_stamp
                                 ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM tagged)
SELECT time_stamp, country_code, loc,
       CASE WHEN NOT off THEN temperature_2m END AS temperature_2m,
       CASE WHEN NOT off THEN shortwave_radiation END AS shortwave_radiation,
       CASE WHEN NOT off THEN direct_radiation END AS direct_radiation,
       CASE WHEN NOT off THEN diffuse_radiation END AS diffuse_radiation,
       CASE WHEN NOT off THEN wind_speed_10m END AS wind_speed_10m,
       CASE WHEN NOT off THEN cloud_cover END AS cloud_cover,
       CASE WHEN off THEN wind_speed_10m END AS wind_speed_10m_off
FROM ranked WHERE rn = 1
