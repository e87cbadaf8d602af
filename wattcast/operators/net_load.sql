-- uses: hourly_load, generation_normalize
-- What is left of a zone's hourly load after solar and wind, which count with the reading stamped on that hour.
WITH on_the_hour AS (
  SELECT country_code, time_stamp AS hourly, solar_generation, wind_generation_off, wind_generation_on,
         solar_generation + wind_generation_off + wind_generation_on AS renewable_mw
  FROM generation_normalize
)
SELECT hourly, country_code, avg_load_mw, solar_generation, wind_generation_off, wind_generation_on,
       avg_load_mw - renewable_mw AS net_load_mw
FROM hourly_load INNER JOIN on_the_hour USING (country_code, hourly)
