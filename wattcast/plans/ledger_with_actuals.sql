-- uses: ledger_accepted, forecast_features
-- Accepted ledger forecasts next to actual generation, with errors.
SELECT f.hourly, l.model, f.country_code, f.net_balance,
       f.solar_generation AS solar_generation_actual, f.wind_generation_off AS wind_generation_off_actual,
       f.wind_generation_on AS wind_generation_on_actual,
       l.solar_generation_pred, l.wind_generation_off_pred, l.wind_generation_on_pred,
       f.solar_generation - l.solar_generation_pred AS solar_generation_error,
       f.wind_generation_off - l.wind_generation_off_pred AS wind_generation_off_error,
       f.wind_generation_on - l.wind_generation_on_pred AS wind_generation_on_error,
       l.quantile_10, l.quantile_50, l.quantile_90
FROM ledger_accepted l JOIN forecast_features f ON f.country_code = l.country_code AND f.hourly = l.time_stamp
