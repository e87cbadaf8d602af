-- uses: net_load
-- Renewable total and its share of load as a fraction.
SELECT hourly, country_code, avg_load_mw, solar_generation,
       solar_generation + wind_generation_off + wind_generation_on AS renewable_total_mw,
       (solar_generation + wind_generation_off + wind_generation_on) / nullif(avg_load_mw, 0) AS renewable_share_percent
FROM net_load
