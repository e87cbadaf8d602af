-- uses: capacity_normalize
-- Capacity snapshots with their Central European calendar year.
SELECT country_code, time_stamp,
       CAST(year(timezone('Europe/Berlin', timezone('UTC', time_stamp))) AS INTEGER) AS year,
       solar_generation_capacity, wind_generation_off_capacity, wind_generation_on_capacity
FROM capacity_normalize
