-- uses: scored_pairs
-- Mean absolute error per model and target.
SELECT model, target, count(*) AS n, avg(abs(actual - prediction)) AS mae
FROM scored_pairs GROUP BY model, target
