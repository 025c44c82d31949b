-- uses: order_trip_calls, located_stops, stream_trip_spans
WITH hops AS (
    SELECT trip_id, radians(lon) AS lon2, radians(lat) AS lat2,
           lag(radians(lon)) OVER calls AS lon1, lag(radians(lat)) OVER calls AS lat1
    FROM order_trip_calls JOIN located_stops USING (stop_id)
    WINDOW calls AS (PARTITION BY trip_id ORDER BY call_number)
), measured AS (
    SELECT trip_id,
           2 * 6371 * asin(sqrt(
               pow(sin((lat2 - lat1) / 2), 2) + cos(lat1) * cos(lat2) * pow(sin((lon2 - lon1) / 2), 2)
           )) AS km
    FROM hops
), lengths AS (
    SELECT trip_id, sum(km) AS length_km FROM measured GROUP BY ALL
)
SELECT trip_id, route_id, route_type, call_count, coalesce(length_km, 0) AS length_km, first_stop_id, last_stop_id,
       start_secs, end_secs, duration_secs, start_secs // 3600 % 24 AS start_hour, duration_secs / 60 AS actual_minutes
FROM stream_trip_spans JOIN trips USING (trip_id) JOIN routes USING (route_id) LEFT JOIN lengths USING (trip_id)
