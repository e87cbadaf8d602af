-- uses: prepared_rows
-- Target hours of the 24-row sequence samples, with their position.
SELECT country_code, split, hourly, position FROM (
    SELECT country_code, split, hourly,
           row_number() OVER (PARTITION BY country_code, split ORDER BY hourly) AS position
    FROM prepared_rows)
WHERE position > 24
