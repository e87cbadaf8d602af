-- uses: forecast_features
-- Feature rows in the half-open window [2024-11-30 18:00, 2024-12-31 18:00).
SELECT hourly, country_code, net_balance, renewable_share_percent FROM forecast_features
WHERE hourly >= TIMESTAMP '2024-11-30 18:00:00' AND hourly < TIMESTAMP '2024-12-31 18:00:00'
