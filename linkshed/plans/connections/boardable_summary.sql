-- uses: placed_pairs, route_trips
WITH patterns AS (
    SELECT route_type, from_loc_code, to_loc_code, from_locality, to_locality, weekday, weekend, route_short_name,
           [monday, tuesday, wednesday, thursday, friday, saturday, sunday] AS flags,
           count(DISTINCT trip_id) AS runs, favg(travel_time) AS mean
    FROM placed_pairs JOIN route_trips USING (trip_id)
    WHERE route_short_name IS NOT NULL AND travel_time IS NOT NULL AND from_loc_code != to_loc_code
      AND pickup_from IS DISTINCT FROM 1 AND drop_off_to IS DISTINCT FROM 1
    GROUP BY ALL
)
SELECT * EXCLUDE (route_short_name, runs, mean), count(*) AS number_of_routes,
       floor(sum(runs))::BIGINT AS number_of_trips_per_day,
       greatest(round_even(round(min(mean), 9), 0), 1)::BIGINT AS travel_time_min,
       greatest(round_even(round(max(mean), 9), 0), 1)::BIGINT AS travel_time_max,
       greatest(round_even(round(median(mean), 9), 0), 1)::BIGINT AS travel_time_median
FROM (SELECT * EXCLUDE (flags, runs, mean), median(runs) AS runs, avg(mean) AS mean FROM patterns GROUP BY ALL)
GROUP BY ALL
