-- Saved predictions with UTC hours.
SELECT model, country_code, timezone('UTC', hourly) AS hourly, target, alpha, prediction
FROM model_predictions
