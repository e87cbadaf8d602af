-- The registered tables and views with the job each holds.
SELECT * FROM (VALUES
    ('meteo', 'table', 'weather_ingest'), ('entso_e_load', 'table', 'load_normalize'),
    ('entso_e_generation', 'table', 'generation_normalize'),
    ('entso_e_capacity', 'table', 'capacity_normalize'), ('entso_e_flows', 'table', 'flows_normalize'),
    ('ledger', 'table', 'ledger_append'), ('net_load', 'view', 'net_load'),
    ('v_renewable_share', 'view', 'renewable_share'), ('v_grid_balance', 'view', 'grid_balance'),
    ('v_weather_generation', 'view', 'weather_generation'),
    ('v_forecast_features', 'view', 'forecast_features'),
    ('v_ledger_with_actuals', 'view', 'ledger_with_actuals')) AS t(name, kind, source)
