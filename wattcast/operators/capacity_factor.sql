-- uses: forecast_features, capacity_by_year
-- Generation divided by capacity per technology.
SELECT f.country_code, f.hourly,
       f.solar_generation / nullif(c.solar_generation_capacity, 0) AS solar_generation,
       f.wind_generation_on / nullif(c.wind_generation_on_capacity, 0) AS wind_generation_on,
       f.wind_generation_off / nullif(c.wind_generation_off_capacity, 0) AS wind_generation_off
FROM forecast_features f JOIN capacity_by_year c ON c.country_code = f.country_code AND c.hourly = f.hourly
