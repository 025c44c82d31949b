WITH patterns AS (
    SELECT trip_id, list(stop_id ORDER BY stop_sequence, stop_id) AS stop_ids
    FROM (SELECT DISTINCT trip_id, stop_sequence, stop_id FROM stop_times WHERE stop_id IS NOT NULL)
    GROUP BY ALL
)
SELECT route_id, min(trip_id) AS first_trip_id, stop_ids, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY route_id) AS route_share
FROM patterns JOIN trips USING (trip_id)
GROUP BY route_id, stop_ids
