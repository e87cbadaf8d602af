-- uses: point_pairs
-- Pairs with a known actual, with the mean actual of their model and target.
SELECT *, avg(actual) OVER (PARTITION BY model, target) AS mean_actual
FROM point_pairs WHERE actual IS NOT NULL
