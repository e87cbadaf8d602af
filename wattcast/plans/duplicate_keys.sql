-- uses: capacity_years
-- Ledger keys sent more than once and zone-years with several capacity snapshots.
SELECT 'ledger' AS source, country_code, model, timezone('UTC', time_stamp) AS time_stamp,
       CAST(NULL AS INTEGER) AS year, count(*) AS n
FROM forecast_ledger GROUP BY time_stamp, country_code, model HAVING count(*) > 1
UNION ALL
SELECT 'capacity', country_code, NULL, NULL, year, count(DISTINCT time_stamp)
FROM capacity_years GROUP BY country_code, year HAVING count(DISTINCT time_stamp) > 1
