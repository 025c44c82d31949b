-- uses: stop_times_typed, route_trips
SELECT stop_times_typed.*, route_id, route_short_name, route_type, service_id, direction_id,
       monday, tuesday, wednesday, thursday, friday, saturday, sunday, weekday, weekend
FROM stop_times_typed JOIN route_trips USING (trip_id)
