-- uses: active_services
SELECT trip_id, route_id, service_id, direction_id, shape_id,
       monday, tuesday, wednesday, thursday, friday, saturday, sunday, weekday, weekend
FROM trips JOIN active_services USING (service_id)
