-- One load value per zone and reading time: latest fetched_at wins, then the larger value (NULL lowest).
-- NaN is tested through its text form: DuckDB folds isnan() away using Parquet statistics, which omit NaN.
SELECT country_code, time_stamp, total_load, fetched_at FROM (
    SELECT country_code, timezone('UTC', time_stamp) AS time_stamp,
           CASE WHEN (total_load::VARCHAR = 'nan') THEN NULL ELSE total_load END AS total_load,
           timezone('UTC', fetched_at) AS fetched_at,
           row_number() OVER (PARTITION BY country_code, time_stamp ORDER BY fetched_at DESC,
               CASE WHEN (total_load::VARCHAR = 'nan') THEN NULL ELSE total_load END DESC NULLS LAST) AS rn
    FROM grid_load)
WHERE rn = 1
