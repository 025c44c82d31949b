-- uses: call_pairs, route_trips
SELECT from_stop_id, to_stop_id, pickup_from, drop_off_to, trip_id, route_short_name, route_type, travel_time,
       monday, tuesday, wednesday, thursday, friday, saturday, sunday, weekday, weekend
FROM call_pairs JOIN route_trips USING (trip_id)
WHERE route_short_name IS NOT NULL
