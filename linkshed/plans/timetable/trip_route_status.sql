-- uses: route_trips, route_full_coverage
SELECT trip_id, route_id, route_short_name, route_type, trip.weekday, trip.weekend,
       coverage.weekday AS route_weekday, coverage.weekend AS route_weekend
FROM route_trips trip LEFT JOIN route_full_coverage coverage USING (route_short_name)
