-- Solar, offshore and onshore generation per zone and reading time ('Actual Aggregated' only).
WITH g AS (
    SELECT country_code, timezone('UTC', time_stamp) AS ts, technology, measure,
           CASE WHEN (value::VARCHAR = 'nan') THEN NULL ELSE value END AS v, fetched_at
    FROM generation_mix),
latest AS (
    SELECT country_code, ts, technology, v FROM (
        SELECT *, row_number() OVER (PARTITION BY country_code, ts, technology
                                     ORDER BY fetched_at DESC, v DESC NULLS LAST) AS rn
        FROM g WHERE measure = 'Actual Aggregated'
                 AND technology IN ('Solar', 'Wind Offshore', 'Wind Onshore'))
    WHERE rn = 1),
has AS (
    SELECT country_code,
           bool_or(technology = 'Solar' AND measure = 'Actual Aggregated') AS hs,
           bool_or(technology = 'Wind Offshore' AND measure = 'Actual Aggregated') AS hoff,
           bool_or(technology = 'Wind Onshore' AND measure = 'Actual Aggregated') AS hon
    FROM g GROUP BY country_code),
keys AS (SELECT DISTINCT country_code, ts FROM g)
SELECT k.country_code, k.ts AS time_stamp,
       CASE WHEN h.hs THEN s.v ELSE 0.0 END AS solar_generation,
       CASE WHEN h.hoff THEN f.v ELSE 0.0 END AS wind_generation_off,
       CASE WHEN h.hon THEN o.v ELSE 0.0 END AS wind_generation_on
FROM keys k
JOIN has h ON h.country_code = k.country_code
LEFT JOIN latest s ON s.country_code = k.country_code AND s.ts = k.ts AND s.technology = 'Solar'
LEFT JOIN latest f ON f.country_code = k.country_code AND f.ts = k.ts AND f.technology = 'Wind Offshore'
LEFT JOIN latest o ON o.country_code = k.country_code AND o.ts = k.ts AND o.technology = 'Wind Onshore'
