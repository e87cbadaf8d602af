-- uses: net_load, flow_total
-- Net load minus the zone's outbound flows at that hour.
SELECT n.hourly, n.country_code, n.avg_load_mw, n.net_load_mw - f.flow_total_mw AS net_balance
FROM net_load n JOIN flow_total f ON f.country_code = n.country_code AND f.time_stamp = n.hourly
