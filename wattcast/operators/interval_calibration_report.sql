-- uses: calibrated_bands
-- Coverage of the tested pairs before and after calibration.
SELECT model, target, count(*) AS n, any_value(margin) AS margin,
       avg(CASE WHEN q_low <= actual AND actual <= q_high THEN 1.0 ELSE 0.0 END) AS coverage_before,
       avg(CAST(covered AS DOUBLE)) AS coverage_after
FROM calibrated_bands GROUP BY model, target
