-- Every flow row of a listed border, repeats kept, NaN read as NULL.
SELECT timezone('UTC', f.time_stamp) AS time_stamp, f.from_zone, f.to_zone,
       CASE WHEN (f.flow_mw::VARCHAR = 'nan') THEN NULL ELSE f.flow_mw END AS flow_mw,
       timezone('UTC', f.fetched_at) AS fetched_at
FROM border_flows f
WHERE EXISTS (SELECT 1 FROM zone_borders b WHERE b.from_zone = f.from_zone AND b.to_zone = f.to_zone)
