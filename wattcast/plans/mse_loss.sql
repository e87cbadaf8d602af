-- uses: scored_pairs
-- Mean squared error per model over all targets.
SELECT model, count(*) AS n, avg((actual - prediction) ^ 2) AS mse FROM scored_pairs GROUP BY model
