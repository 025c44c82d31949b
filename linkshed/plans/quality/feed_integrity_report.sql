-- uses: stop_times_typed, located_stops, dated_services
WITH outcomes (check_name, passes) AS (
    SELECT 'call_unknown_trip', trip_id IN (SELECT trip_id FROM trips) FROM stop_times
    UNION ALL SELECT 'call_unknown_stop', stop_id IN (SELECT stop_id FROM stops) FROM stop_times
    UNION ALL SELECT 'call_untimed', arrival_time_secs + departure_time_secs IS NOT NULL FROM stop_times_typed
    UNION ALL SELECT 'trip_unknown_route', route_id IN (SELECT route_id FROM routes) FROM trips
    UNION ALL SELECT 'trip_unknown_service',
        service_id IN (SELECT service_id FROM calendar UNION SELECT service_id FROM calendar_dates) FROM trips
    UNION ALL SELECT 'trip_unknown_shape', shape_id IS NULL OR shape_id IN (SELECT shape_id FROM shapes) FROM trips
    UNION ALL SELECT 'trip_too_short', (SELECT count(*) FROM stop_times WHERE trip_id = trips.trip_id) >= 2 FROM trips
    UNION ALL SELECT 'route_unnamed', route_short_name IS NOT NULL FROM routes
    UNION ALL SELECT 'stop_bad_position', stop_id IN (SELECT stop_id FROM located_stops) FROM stops
    UNION ALL SELECT 'stop_unknown_parent',
        parent_station IS NULL OR parent_station IN (SELECT stop_id FROM stops) FROM stops
    UNION ALL SELECT 'service_bad_dates', start_date <= end_date FROM dated_services
)
SELECT check_name, count(*) FILTER (passes IS NOT TRUE) AS bad_rows, count(*) AS checked_rows
FROM outcomes
GROUP BY ALL
