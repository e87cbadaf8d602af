-- uses: hourly_load
-- The hourly load table kept by the stream, after everything landed.
SELECT * FROM hourly_load
