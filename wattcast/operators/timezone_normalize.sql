-- Central European wall-clock time, local date and hours in that local day.
WITH k AS (SELECT DISTINCT country_code, time_stamp FROM grid_load),
l AS (SELECT country_code, time_stamp, timezone('Europe/Berlin', time_stamp) AS local_time FROM k)
SELECT country_code, timezone('UTC', time_stamp) AS time_stamp, local_time,
       CAST(local_time AS DATE) AS local_date,
       CAST(epoch(timezone('Europe/Berlin', CAST(CAST(local_time AS DATE) + INTERVAL 1 DAY AS TIMESTAMP))
                - timezone('Europe/Berlin', CAST(CAST(local_time AS DATE) AS TIMESTAMP))) / 3600 AS INTEGER) AS day_hours
FROM l
