-- Daily ledger batches appended to an empty ledger: rows, violations, acceptance.
WITH l AS (
    SELECT timezone('UTC', time_stamp) AS ts, * EXCLUDE (time_stamp) FROM forecast_ledger),
r AS (
    SELECT country_code, model, CAST(ts AS DATE) AS day,
           (CASE WHEN date_trunc('hour', ts) <> ts THEN 1 ELSE 0 END)
           + (solar_generation_pred IS NULL)::INT + (wind_generation_off_pred IS NULL)::INT
           + (wind_generation_on_pred IS NULL)::INT
           + (CASE WHEN NOT coalesce(quantile_10 <= quantile_50 AND quantile_50 <= quantile_90, true) THEN 1 ELSE 0 END)
           + (CASE WHEN situation IS NOT NULL AND NOT coalesce(json_valid(situation), false) THEN 1 ELSE 0 END)
           + (CASE WHEN count(*) OVER (PARTITION BY ts, country_code, model) > 1 THEN 1 ELSE 0 END) AS v
    FROM l)
SELECT country_code, model, day, count(*) AS n_rows, CAST(sum(v) AS BIGINT) AS n_violations,
       sum(v) = 0 AS accepted
FROM r GROUP BY country_code, model, day
