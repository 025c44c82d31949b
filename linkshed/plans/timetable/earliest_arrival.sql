-- uses: wednesday_rides
WITH RECURSIVE reached (stop_id, secs) AS (
    SELECT '000001', 28800
    UNION
    SELECT to_stop_id, min(arrives)
    FROM reached JOIN wednesday_rides ON from_stop_id = stop_id AND departs >= secs
    GROUP BY ALL
)
SELECT stop_id, min(secs) AS arrival_secs FROM reached GROUP BY ALL
