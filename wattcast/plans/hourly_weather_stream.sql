-- uses: hourly_weather
-- The hourly weather table kept by the stream, after everything landed.
SELECT * FROM hourly_weather
