-- uses: ledger_with_actuals
-- Runs of hours in which all ledger models miss the actual generation in the same direction.
WITH e AS (
    SELECT country_code, hourly, model, 'solar_generation' AS target, solar_generation_error AS e FROM ledger_with_actuals
    UNION ALL SELECT country_code, hourly, model, 'wind_generation_off', wind_generation_off_error FROM ledger_with_actuals
    UNION ALL SELECT country_code, hourly, model, 'wind_generation_on', wind_generation_on_error FROM ledger_with_actuals),
u AS (
    SELECT *, sqrt(avg(e * e) OVER (PARTITION BY country_code, target, model)) AS usual FROM e WHERE e IS NOT NULL),
m AS (
    SELECT country_code, target, hourly, count(*) AS n, sum(e) AS total, max(e) < 0 AS is_over
    FROM u GROUP BY country_code, target, hourly
    HAVING count(*) >= 2 AND bool_and(abs(e) > usual) AND (min(e) > 0 OR max(e) < 0)),
s AS (
    SELECT *, CASE WHEN lag(hourly) OVER w = hourly - INTERVAL 1 HOUR AND lag(is_over) OVER w = is_over
                   THEN 0 ELSE 1 END AS opens
    FROM m WINDOW w AS (PARTITION BY country_code, target ORDER BY hourly)),
r AS (SELECT *, sum(opens) OVER (PARTITION BY country_code, target ORDER BY hourly) AS run FROM s)
SELECT country_code, target, min(hourly) AS start_hour, max(hourly) AS end_hour, count(*) AS n_hours,
       CASE WHEN any_value(is_over) THEN 'over' ELSE 'under' END AS direction, sum(total) / sum(n) AS mean_error_mw
FROM r GROUP BY country_code, target, run
