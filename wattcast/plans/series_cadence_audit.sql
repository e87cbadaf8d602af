-- uses: load_normalize
-- Per zone: reporting step, gaps, coverage and NULL loads.
WITH d AS (
    SELECT country_code, time_stamp,
           CAST(epoch(time_stamp - lag(time_stamp) OVER (PARTITION BY country_code ORDER BY time_stamp)) / 60 AS BIGINT) AS m
    FROM load_normalize),
h AS (SELECT country_code, m, count(*) AS c FROM d WHERE m IS NOT NULL GROUP BY ALL),
s AS (SELECT country_code, m AS step FROM (
          SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY c DESC, m) AS rn FROM h) WHERE rn = 1),
g AS (SELECT h.country_code, sum(c) AS n_gaps, sum(c * (floor(m / step) - 1)) AS missing_steps
      FROM h JOIN s USING (country_code) WHERE m > step GROUP BY ALL),
b AS (SELECT country_code, count(*) AS n_timestamps, min(time_stamp) AS first_time_stamp,
             max(time_stamp) AS last_time_stamp, count(*) FILTER (WHERE total_load IS NULL) AS n_null_loads
      FROM load_normalize GROUP BY country_code)
SELECT b.country_code, b.n_timestamps, b.first_time_stamp, b.last_time_stamp, s.step AS step_minutes,
       CAST(coalesce(g.n_gaps, 0) AS BIGINT) AS n_gaps, CAST(coalesce(g.missing_steps, 0) AS BIGINT) AS missing_steps,
       b.n_null_loads
FROM b LEFT JOIN s USING (country_code) LEFT JOIN g USING (country_code)
