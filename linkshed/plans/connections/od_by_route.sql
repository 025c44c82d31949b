-- uses: od_by_day_pattern
SELECT route_type, route_short_name, from_loc_code, to_loc_code, from_locality, to_locality, weekday, weekend,
       median(number_of_trips)::DOUBLE AS number_of_trips, avg(travel_time) AS travel_time
FROM od_by_day_pattern
GROUP BY ALL
