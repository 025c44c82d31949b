-- uses: od_by_route
SELECT route_type, from_loc_code, to_loc_code, from_locality, to_locality, weekday, weekend,
       count(DISTINCT route_short_name) AS number_of_routes, sum(number_of_trips) AS number_of_trips_per_day,
       min(travel_time) AS travel_time_min, max(travel_time) AS travel_time_max,
       median(travel_time) AS travel_time_median
FROM od_by_route
GROUP BY ALL
