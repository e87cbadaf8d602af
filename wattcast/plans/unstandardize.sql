-- uses: model_rows
-- Train and valid targets mapped back to capacity factors.
SELECT country_code, hourly, split, [t_solar_generation, t_wind_generation_on, t_wind_generation_off, t_renewable_total_capacity_factor] AS targets FROM model_rows WHERE split IN ('train', 'valid')
