-- uses: weather_shred
-- Inland and offshore readings stacked by name; offshore wind moves to its own column.
SELECT s.response_id, s.loc, s.time_stamp,
       CASE WHEN NOT coalesce(w.offshore, false) THEN s.temperature_2m END AS temperature_2m,
       CASE WHEN NOT coalesce(w.offshore, false) THEN s.shortwave_radiation END AS shortwave_radiation,
       CASE WHEN NOT coalesce(w.offshore, false) THEN s.direct_radiation END AS direct_radiation,
       CASE WHEN NOT coalesce(w.offshore, false) THEN s.diffuse_radiation END AS diffuse_radiation,
       CASE WHEN NOT coalesce(w.offshore, false) THEN s.wind_speed_10m END AS wind_speed_10m,
       CASE WHEN NOT coalesce(w.offshore, false) THEN s.cloud_cover END AS cloud_cover,
       CASE WHEN coalesce(w.offshore, false) THEN s.wind_speed_10m END AS wind_speed_10m_off
FROM weather_shred s JOIN weather_sites w ON w.loc = s.loc
