-- Hour bucket and UTC year of every load reading.
SELECT country_code, timezone('UTC', time_stamp) AS time_stamp,
       date_trunc('hour', timezone('UTC', time_stamp)) AS hourly,
       CAST(year(timezone('UTC', time_stamp)) AS INTEGER) AS year
FROM grid_load
