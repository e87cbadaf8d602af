-- uses: scored_pairs
-- Root mean squared error per model and target.
SELECT model, target, count(*) AS n, sqrt(avg((actual - prediction) ^ 2)) AS rmse
FROM scored_pairs GROUP BY model, target
