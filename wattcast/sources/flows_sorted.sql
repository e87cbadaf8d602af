-- uses: flows_normalize
-- order: time_stamp, from_zone, to_zone
-- Normalised flows in time order.
SELECT time_stamp, from_zone, to_zone, flow_mw FROM flows_normalize
