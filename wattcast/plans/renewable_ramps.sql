-- uses: renewable_share
-- Per zone: hour pairs, steepest rise and fall and mean absolute change of the renewable total.
WITH r AS (
    SELECT a.country_code, a.renewable_total_mw - b.renewable_total_mw AS ramp
    FROM renewable_share a JOIN renewable_share b
      ON b.country_code = a.country_code AND b.hourly + INTERVAL 1 HOUR = a.hourly
    WHERE a.renewable_total_mw IS NOT NULL AND b.renewable_total_mw IS NOT NULL)
SELECT country_code, count(*) AS n_pairs, max(ramp) AS max_up_mw, min(ramp) AS max_down_mw,
       avg(abs(ramp)) AS mean_abs_ramp_mw
FROM r GROUP BY country_code
