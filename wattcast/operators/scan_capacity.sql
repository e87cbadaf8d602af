-- uses: capacity_years
-- Capacity snapshots of Central European years 2020-2024.
SELECT * FROM capacity_years WHERE year BETWEEN 2020 AND 2024
