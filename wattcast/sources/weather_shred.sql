-- One row per hour of each usable weather response; time read as UTC.
WITH p AS (
    SELECT response_id, loc, fetched_at, json_extract(payload, '$.hourly') AS h
    FROM weather_payloads WHERE json_valid(payload)),
ok AS (
    SELECT * FROM p
    WHERE json_type(h) = 'OBJECT' AND json_type(h, '$.time') = 'ARRAY'
      AND list_bool_and(list_transform(json_keys(h), lambda k:
              json_type(json_extract(h, '$."' || k || '"')) <> 'ARRAY'
              OR json_array_length(json_extract(h, '$."' || k || '"')) = json_array_length(h, '$.time')))),
arrays AS (
    SELECT response_id, loc, fetched_at,
           CAST(json_extract(h, '$.time') AS VARCHAR[]) AS t,
           CAST(json_extract(h, '$.temperature_2m') AS DOUBLE[]) AS a1,
           CAST(json_extract(h, '$.shortwave_radiation') AS DOUBLE[]) AS a2,
           CAST(json_extract(h, '$.direct_radiation') AS DOUBLE[]) AS a3,
           CAST(json_extract(h, '$.diffuse_radiation') AS DOUBLE[]) AS a4,
           CAST(json_extract(h, '$.wind_speed_10m') AS DOUBLE[]) AS a5,
           CAST(json_extract(h, '$.cloud_cover') AS DOUBLE[]) AS a6
    FROM ok),
rows AS (
    SELECT response_id, loc, fetched_at, unnest(t) AS tm,
           unnest(coalesce(a1, list_transform(t, lambda x: NULL::DOUBLE))) AS temperature_2m,
           unnest(coalesce(a2, list_transform(t, lambda x: NULL::DOUBLE))) AS shortwave_radiation,
           unnest(coalesce(a3, list_transform(t, lambda x: NULL::DOUBLE))) AS direct_radiation,
           unnest(coalesce(a4, list_transform(t, lambda x: NULL::DOUBLE))) AS diffuse_radiation,
           unnest(coalesce(a5, list_transform(t, lambda x: NULL::DOUBLE))) AS wind_speed_10m,
           unnest(coalesce(a6, list_transform(t, lambda x: NULL::DOUBLE))) AS cloud_cover
    FROM arrays)
SELECT response_id, loc, strptime(tm, '%Y-%m-%dT%H:%M') AS time_stamp, temperature_2m,
       shortwave_radiation, direct_radiation, diffuse_radiation, wind_speed_10m, cloud_cover
FROM rows
