-- uses: ledger_with_actuals
-- MW errors of each ledger model per generation type.
WITH e AS (
    SELECT model, 'solar_generation' AS target, solar_generation_error AS e FROM ledger_with_actuals
    UNION ALL SELECT model, 'wind_generation_off', wind_generation_off_error FROM ledger_with_actuals
    UNION ALL SELECT model, 'wind_generation_on', wind_generation_on_error FROM ledger_with_actuals)
SELECT model, target, count(*) AS n, avg(abs(e)) AS mae_mw, sqrt(avg(e * e)) AS rmse_mw, avg(e) AS bias_mw
FROM e WHERE e IS NOT NULL GROUP BY model, target
