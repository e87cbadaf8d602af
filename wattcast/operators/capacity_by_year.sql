-- uses: forecast_features, capacity_years
-- Each feature row with its zone's capacity for the row's UTC year.
SELECT f.country_code, f.hourly, CAST(year(f.hourly) AS INTEGER) AS year,
       c.solar_generation_capacity, c.wind_generation_off_capacity, c.wind_generation_on_capacity
FROM forecast_features f
LEFT JOIN capacity_years c ON c.country_code = f.country_code AND c.year = year(f.hourly)
