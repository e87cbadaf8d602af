-- uses: hourly_load
-- Features of each hour from the deliveries that had landed a day before it.
WITH loads AS (
    SELECT country_code, timezone('UTC', time_stamp) AS reading, timezone('UTC', fetched_at) AS landed,
           CASE WHEN total_load::VARCHAR = 'nan' THEN NULL ELSE total_load END AS mw FROM grid_load),
generation AS (
    SELECT country_code, timezone('UTC', time_stamp) AS reading, timezone('UTC', fetched_at) AS landed, technology,
           CASE WHEN value::VARCHAR = 'nan' THEN NULL ELSE value END AS mw
    FROM generation_mix WHERE measure = 'Actual Aggregated'),
hours AS (SELECT country_code, hourly, hourly - INTERVAL 24 HOUR AS issued_at, avg_load_mw FROM hourly_load),
seen AS (
    SELECT h.country_code, h.hourly, l.reading, l.mw, row_number() OVER (
        PARTITION BY h.country_code, h.hourly, l.reading ORDER BY l.landed DESC, l.mw DESC NULLS LAST) AS rn
    FROM hours h JOIN loads l ON l.country_code = h.country_code AND l.landed <= h.issued_at),
load_features AS (
    SELECT country_code, hourly,
           avg(mw) FILTER (WHERE date_trunc('hour', reading) = hourly - INTERVAL 48 HOUR) AS load_48h,
           avg(mw) FILTER (WHERE date_trunc('hour', reading) = hourly - INTERVAL 168 HOUR) AS load_168h,
           arg_max(mw, reading) FILTER (WHERE mw IS NOT NULL) AS last_load_mw, max(reading) FILTER (WHERE mw IS NOT NULL) AS last_load_at
    FROM seen WHERE rn = 1 GROUP BY ALL),
made AS (
    SELECT h.country_code, h.hourly, g.technology, g.mw, row_number() OVER (
        PARTITION BY h.country_code, h.hourly, g.reading, g.technology ORDER BY g.landed DESC, g.mw DESC NULLS LAST) AS rn
    FROM hours h JOIN generation g ON g.country_code = h.country_code AND g.landed <= h.issued_at
        AND date_trunc('hour', g.reading) = h.hourly - INTERVAL 48 HOUR),
generation_features AS (
    SELECT country_code, hourly, avg(mw) FILTER (WHERE technology = 'Solar') AS solar_48h,
           avg(mw) FILTER (WHERE technology = 'Wind Onshore') AS wind_on_48h, avg(mw) FILTER (WHERE technology = 'Wind Offshore') AS wind_off_48h
    FROM made WHERE rn = 1 GROUP BY ALL)
SELECT h.country_code, h.hourly, h.issued_at, l.load_48h, l.load_168h, g.solar_48h, g.wind_on_48h, g.wind_off_48h,
       l.last_load_mw, l.last_load_at, h.avg_load_mw AS actual_load_mw
FROM hours h LEFT JOIN load_features l USING (country_code, hourly) LEFT JOIN generation_features g USING (country_code, hourly)
