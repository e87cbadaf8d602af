-- uses: load_normalize
-- The stored load partition of UTC year 2024 after reloading it.
SELECT country_code, time_stamp, total_load, fetched_at FROM load_normalize WHERE year(time_stamp) = 2024
