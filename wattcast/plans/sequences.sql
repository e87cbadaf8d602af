-- uses: prepared_rows
-- Each row after the first 24 of its zone and split, with the previous 24 feature arrays.
SELECT country_code, split, hourly, inputs, targets FROM (
    SELECT country_code, split, hourly, targets,
           list(features) OVER (PARTITION BY country_code, split ORDER BY hourly
                                ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS inputs,
           row_number() OVER (PARTITION BY country_code, split ORDER BY hourly) AS position
    FROM prepared_rows)
WHERE position > 24
