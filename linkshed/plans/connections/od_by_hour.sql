-- uses: placed_pairs, route_trips
SELECT from_loc_code, to_loc_code, departs // 3600 AS departure_hour, count(DISTINCT trip_id) AS trip_count,
       favg(travel_time) AS mean_minutes, min(travel_time) AS fastest_minutes
FROM placed_pairs JOIN route_trips USING (trip_id)
WHERE route_short_name IS NOT NULL AND wednesday = 1 AND travel_time IS NOT NULL AND from_loc_code != to_loc_code
GROUP BY ALL
