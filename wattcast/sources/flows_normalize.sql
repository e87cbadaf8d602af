-- uses: union_borders
-- One outbound flow per listed border and reading time, latest delivery kept.
SELECT time_stamp, from_zone, to_zone, flow_mw FROM (
    SELECT *, row_number() OVER (PARTITION BY from_zone, to_zone, time_stamp
                                 ORDER BY fetched_at DESC, flow_mw DESC NULLS LAST) AS rn
    FROM union_borders)
WHERE rn = 1
