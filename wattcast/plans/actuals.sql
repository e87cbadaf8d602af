-- uses: actuals_wide
-- Long 2024 actuals: one row per zone, hour and target (NULL values kept).
SELECT country_code, hourly, 'solar_generation' AS target, solar_generation AS actual FROM actuals_wide
UNION ALL SELECT country_code, hourly, 'wind_generation_on', wind_generation_on FROM actuals_wide
UNION ALL SELECT country_code, hourly, 'wind_generation_off', wind_generation_off FROM actuals_wide
UNION ALL SELECT country_code, hourly, 'renewable_total_capacity_factor', renewable_total_capacity_factor
FROM actuals_wide
