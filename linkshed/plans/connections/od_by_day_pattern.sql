-- uses: placed_pairs, route_trips
SELECT route_type, route_short_name, from_loc_code, to_loc_code, from_locality, to_locality,
       monday, tuesday, wednesday, thursday, friday, saturday, sunday, weekday, weekend,
       count(DISTINCT trip_id) AS number_of_trips, favg(travel_time) AS travel_time
FROM placed_pairs JOIN route_trips USING (trip_id)
WHERE route_short_name IS NOT NULL AND travel_time IS NOT NULL
GROUP BY ALL
