-- How late readings land and how long they are revised, per series.
WITH d AS (
    SELECT country_code, 'load' AS kind, 'all' AS series, time_stamp AS ts, fetched_at AS f, total_load AS mw FROM grid_load
    UNION ALL SELECT country_code, CASE measure WHEN 'Actual Aggregated' THEN 'generation' ELSE 'consumption' END,
                     technology, time_stamp, fetched_at, value
              FROM generation_mix WHERE measure IN ('Actual Aggregated', 'Actual Consumption')
    UNION ALL SELECT from_zone, 'export', to_zone, time_stamp, fetched_at, flow_mw FROM border_flows
              WHERE (from_zone, to_zone) IN (SELECT (from_zone, to_zone) FROM zone_borders)),
v AS (
    SELECT country_code, kind, series, ts, f, max(CASE WHEN mw::VARCHAR = 'nan' THEN NULL ELSE mw END) AS mw
    FROM d GROUP BY ALL),
w AS (
    SELECT *, first_value(mw) OVER up AS first_mw, last_value(mw) OVER up AS final_mw, min(f) OVER up AS landed
    FROM v WINDOW up AS (PARTITION BY country_code, kind, series, ts ORDER BY f
                         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
x AS (SELECT *, max(f) FILTER (WHERE mw IS DISTINCT FROM final_mw) OVER (PARTITION BY country_code, kind, series, ts) AS other FROM w),
r AS (
    SELECT country_code, kind, series, ts, first_mw, final_mw, other IS NOT NULL AS revised, landed,
           min(f) FILTER (WHERE other IS NULL OR f > other) AS settled
    FROM x GROUP BY ALL),
h AS (
    SELECT *, greatest(0, ceil(epoch_us(landed - ts) / 3600000000))::BIGINT AS landed_h,
           greatest(0, ceil(epoch_us(settled - ts) / 3600000000))::BIGINT AS settled_h FROM r)
SELECT country_code, kind, series, count(*) AS n_readings, count(*) FILTER (WHERE revised) AS n_revised,
       avg(abs(final_mw - first_mw)) FILTER (WHERE revised) AS mean_change_mw,
       quantile_disc(landed_h, 0.99) AS landed_99_h, max(settled_h) AS settled_all_h
FROM h GROUP BY ALL
