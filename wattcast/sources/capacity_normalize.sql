-- Installed solar, offshore and onshore capacity per zone and snapshot time.
WITH c AS (
    SELECT country_code, timezone('UTC', time_stamp) AS ts, technology,
           CASE WHEN (value::VARCHAR = 'nan') THEN NULL ELSE value END AS v, fetched_at
    FROM capacity_mix),
latest AS (
    SELECT country_code, ts, technology, v FROM (
        SELECT *, row_number() OVER (PARTITION BY country_code, ts, technology
                                     ORDER BY fetched_at DESC, v DESC NULLS LAST) AS rn
        FROM c)
    WHERE rn = 1),
keys AS (SELECT DISTINCT country_code, ts FROM c)
SELECT k.country_code, k.ts AS time_stamp,
       s.v AS solar_generation_capacity, f.v AS wind_generation_off_capacity,
       o.v AS wind_generation_on_capacity
FROM keys k
LEFT JOIN latest s ON s.country_code = k.country_code AND s.ts = k.ts AND s.technology = 'Solar'
LEFT JOIN latest f ON f.country_code = k.country_code AND f.ts = k.ts AND f.technology = 'Wind Offshore'
LEFT JOIN latest o ON o.country_code = k.country_code AND o.ts = k.ts AND o.technology = 'Wind Onshore'
