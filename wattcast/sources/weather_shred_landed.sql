-- uses: weather_shred
-- Shredded weather rows with their landing time (for de-duplication).
SELECT s.*, timezone('UTC', p.fetched_at) AS fetched_at
FROM (SELECT * FROM weather_shred) s JOIN weather_payloads p ON p.response_id = s.response_id
