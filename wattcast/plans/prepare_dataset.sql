-- uses: prepared_rows
-- The prepared model table.
SELECT * FROM prepared_rows
