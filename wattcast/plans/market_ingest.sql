-- uses: load_normalize, generation_normalize, capacity_normalize, flows_normalize
-- Rows written per table and zone when no dates are given.
SELECT 'load' AS table_name, country_code, count(*) AS n_rows FROM load_normalize GROUP BY country_code
UNION ALL SELECT 'generation', country_code, count(*) FROM generation_normalize GROUP BY country_code
UNION ALL SELECT 'capacity', country_code, count(*) FROM capacity_normalize GROUP BY country_code
UNION ALL SELECT 'flows', from_zone, count(*) FROM flows_normalize GROUP BY from_zone
