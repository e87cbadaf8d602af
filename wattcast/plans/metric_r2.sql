-- uses: scored_pairs
-- Coefficient of determination per model and target.
SELECT model, target, count(*) AS n,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN min(actual) = max(actual) THEN CASE WHEN sum((actual - prediction) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((actual - prediction) ^ 2) / sum((actual - mean_actual) ^ 2) END AS r2
FROM scored_pairs GROUP BY model, target
