-- uses: load_normalize, flows_normalize
-- Energy in MWh per zone, series and Central European day.
WITH g AS (
    SELECT country_code, timezone('UTC', time_stamp) AS time_stamp, technology, measure, fetched_at,
           CASE WHEN (value::VARCHAR = 'nan') THEN NULL ELSE value END AS mw
    FROM generation_mix WHERE measure IN ('Actual Aggregated', 'Actual Consumption')),
latest AS (
    SELECT *, row_number() OVER (PARTITION BY country_code, time_stamp, technology, measure
                                 ORDER BY fetched_at DESC, mw DESC NULLS LAST) AS rn FROM g),
r AS (
    SELECT country_code, 'load' AS kind, 'all' AS series, time_stamp, total_load AS mw FROM load_normalize
    UNION ALL SELECT country_code, CASE measure WHEN 'Actual Aggregated' THEN 'generation' ELSE 'consumption' END,
                     technology, time_stamp, mw FROM latest WHERE rn = 1
    UNION ALL SELECT from_zone, 'export', to_zone, time_stamp, flow_mw FROM flows_normalize
    UNION ALL SELECT to_zone, 'import', from_zone, time_stamp, flow_mw FROM flows_normalize),
h AS (
    SELECT country_code, kind, series, date_trunc('hour', time_stamp) AS hourly, avg(mw) AS mwh FROM r GROUP BY ALL),
d AS (
    SELECT country_code, CAST(timezone('Europe/Berlin', timezone('UTC', hourly)) AS DATE) AS local_date, kind, series,
           sum(mwh) AS energy_mwh, count(mwh) AS n_hours FROM h GROUP BY ALL)
SELECT *, CAST(epoch(timezone('Europe/Berlin', CAST(local_date + INTERVAL 1 DAY AS TIMESTAMP))
                   - timezone('Europe/Berlin', CAST(local_date AS TIMESTAMP))) / 3600 AS INTEGER) AS day_hours,
       n_hours = day_hours AS complete
FROM d
