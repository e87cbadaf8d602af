-- uses: forecast_features
-- Feature rows of UTC year 2024.
SELECT hourly, country_code, net_balance, solar_generation, wind_generation_off, wind_generation_on
FROM forecast_features WHERE year(hourly) = 2024
