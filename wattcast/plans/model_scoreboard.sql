-- uses: metric_rmse, metric_mae, metric_r2
-- RMSE, MAE and R2 per model and target.
SELECT r.model, r.target, r.n, r.rmse, m.mae, q.r2
FROM metric_rmse r JOIN metric_mae m USING (model, target) JOIN metric_r2 q USING (model, target)
