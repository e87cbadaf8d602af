-- uses: grid_balance
-- The grid balance table kept by the streams, after everything landed.
SELECT * FROM grid_balance
