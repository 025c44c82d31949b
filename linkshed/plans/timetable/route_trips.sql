-- uses: active_trips
SELECT route_id, active_trips.* EXCLUDE (route_id), route_short_name, route_type
FROM active_trips JOIN routes USING (route_id)
