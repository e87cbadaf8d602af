-- One row per ledger row and broken rule.
WITH l AS (SELECT timezone('UTC', time_stamp) AS time_stamp, * EXCLUDE (time_stamp) FROM forecast_ledger)
SELECT time_stamp, country_code, model, 'on_the_hour' AS rule FROM l WHERE date_trunc('hour', time_stamp) <> time_stamp
UNION ALL SELECT time_stamp, country_code, model, 'solar_not_null' FROM l WHERE solar_generation_pred IS NULL
UNION ALL SELECT time_stamp, country_code, model, 'wind_off_not_null' FROM l WHERE wind_generation_off_pred IS NULL
UNION ALL SELECT time_stamp, country_code, model, 'wind_on_not_null' FROM l WHERE wind_generation_on_pred IS NULL
UNION ALL SELECT time_stamp, country_code, model, 'quantile_order' FROM l
          WHERE NOT coalesce(quantile_10 <= quantile_50 AND quantile_50 <= quantile_90, true)
