-- uses: wednesday_rides
WITH last_rides AS (
    SELECT * FROM wednesday_rides WHERE to_stop_id = '000001'
), journeys AS (
    SELECT from_stop_id AS stop_id, arrives - departs AS secs, true AS direct FROM last_rides
    UNION ALL
    SELECT a.from_stop_id, b.arrives - a.departs, false
    FROM wednesday_rides a JOIN last_rides b ON b.from_stop_id = a.to_stop_id
    WHERE a.trip_id != b.trip_id AND b.departs - a.arrives BETWEEN 120 AND 1200
)
SELECT stop_id, min(secs) FILTER (direct) AS direct_secs, min(secs) AS best_secs
FROM journeys
WHERE stop_id != '000001'
GROUP BY ALL
