-- uses: wednesday_rides, stops_in_localities, walk_transfers
WITH RECURSIVE changes (here, there, secs) AS (
    SELECT stop_a, stop_b, 300 FROM walk_transfers
    UNION SELECT stop_b, stop_a, 300 FROM walk_transfers
    UNION SELECT to_stop_id, to_stop_id, 0 FROM wednesday_rides
), alighted (origin, stop_id, arrives, rides) USING KEY (origin, stop_id, arrives) AS (
    SELECT DISTINCT loc_code, to_stop_id, arrives, 1
    FROM stops_in_localities JOIN wednesday_rides ON from_stop_id = stop_id
    WHERE loc_code IS NOT NULL AND departs >= 28800 AND arrives <= 32400
    UNION ALL
    SELECT DISTINCT a.origin, r.to_stop_id, r.arrives, a.rides + 1
    FROM alighted a JOIN changes ON here = a.stop_id
    JOIN wednesday_rides r ON r.from_stop_id = there AND r.departs >= a.arrives + secs AND r.arrives <= 32400
    ANTI JOIN recurring.alighted s ON s.origin = a.origin AND s.stop_id = r.to_stop_id AND s.arrives = r.arrives
)
SELECT origin AS from_loc_code, loc_code AS to_loc_code, min(arrives) - 28800 AS travel_secs,
       first(rides ORDER BY arrives, rides) AS rides
FROM alighted JOIN stops_in_localities USING (stop_id)
WHERE origin != loc_code
GROUP BY origin, loc_code
