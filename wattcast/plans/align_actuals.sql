-- uses: predictions, actuals_wide
-- Each model's actual rows at the hours it predicted.
SELECT h.model, a.country_code, a.hourly, a.solar_generation, a.wind_generation_on,
       a.wind_generation_off, a.renewable_total_capacity_factor
FROM (SELECT DISTINCT model, country_code, hourly FROM predictions) h
JOIN actuals_wide a ON a.country_code = h.country_code AND a.hourly = h.hourly
