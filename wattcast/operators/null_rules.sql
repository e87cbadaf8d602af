-- uses: capacity_normalize
-- Known capacities (0 and NULL are unknown), their total and count.
WITH k AS (
    SELECT country_code, time_stamp, nullif(solar_generation_capacity, 0) AS solar_known,
           nullif(wind_generation_off_capacity, 0) AS wind_off_known,
           nullif(wind_generation_on_capacity, 0) AS wind_on_known
    FROM capacity_normalize)
SELECT country_code, time_stamp, solar_known, wind_off_known, wind_on_known,
       nullif(coalesce(solar_known, 0) + coalesce(wind_off_known, 0) + coalesce(wind_on_known, 0), 0)
           AS total_known_capacity,
       CAST((solar_known IS NOT NULL)::INT + (wind_off_known IS NOT NULL)::INT
            + (wind_on_known IS NOT NULL)::INT AS INTEGER) AS n_known
FROM k
