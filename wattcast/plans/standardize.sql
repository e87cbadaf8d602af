-- uses: prepared_rows
-- Scaled features of every split.
SELECT country_code, hourly, split, features FROM prepared_rows
