-- uses: order_trip_calls, route_trips, located_stops
WITH runs AS (
    SELECT route_type, a.stop_id AS from_stop_id, b.stop_id AS to_stop_id,
           b.arrival_time_secs - a.departure_time_secs AS secs,
           2 * 6371000 * asin(list_distance(here.direction, there.direction) / 2) AS distance_m
    FROM route_trips
    JOIN order_trip_calls a USING (trip_id)
    JOIN order_trip_calls b ON b.trip_id = a.trip_id AND b.call_number = a.call_number + 1
    JOIN located_stops here ON here.stop_id = a.stop_id
    JOIN located_stops there ON there.stop_id = b.stop_id
)
SELECT route_type, from_stop_id, to_stop_id, count(*) AS run_count, distance_m, median(secs)::DOUBLE AS median_secs,
       sum(distance_m) / 1000 / nullif(sum(secs) / 3600, 0) AS speed_kmh
FROM runs
WHERE secs >= 0 AND from_stop_id != to_stop_id
GROUP BY route_type, from_stop_id, to_stop_id, distance_m
