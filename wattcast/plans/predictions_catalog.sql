-- uses: predictions
-- Every saved prediction (all models listed).
SELECT * FROM predictions
