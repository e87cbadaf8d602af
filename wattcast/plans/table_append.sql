-- Every landed load row twice, with its UTC year.
WITH l AS (SELECT timezone('UTC', time_stamp) AS time_stamp, country_code, total_load,
                  timezone('UTC', fetched_at) AS fetched_at FROM grid_load)
SELECT *, CAST(year(time_stamp) AS INTEGER) AS year FROM l
UNION ALL
SELECT *, CAST(year(time_stamp) AS INTEGER) AS year FROM l
