-- uses: flows_normalize
-- Sum of outbound flows per zone and reading time.
SELECT from_zone AS country_code, time_stamp, sum(flow_mw) AS flow_total_mw, count(*) AS n_neighbours
FROM flows_normalize GROUP BY 1, 2
