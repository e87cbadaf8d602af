-- uses: predictions
-- Saved predictions read back unchanged.
SELECT * FROM predictions
