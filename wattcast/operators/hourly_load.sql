-- uses: load_normalize
-- Mean load per zone and UTC hour.
SELECT date_trunc('hour', time_stamp) AS hourly, country_code, avg(total_load) AS avg_load_mw
FROM load_normalize GROUP BY 1, 2
