-- uses: placed_pairs, dated_services
WITH weeks AS (
    SELECT unnest(['2026-01-05', '2026-01-12', '2026-01-19', '2026-01-26'])::DATE AS week_start
), patterns AS (
    SELECT week_start, route_type, from_loc_code, to_loc_code, from_locality, to_locality,
           greatest(monday, tuesday, wednesday, thursday, friday) AS weekday, greatest(saturday, sunday) AS weekend,
           route_short_name, [monday, tuesday, wednesday, thursday, friday, saturday, sunday] AS flags,
           count(DISTINCT trip_id) AS runs, favg(travel_time) AS mean
    FROM weeks
    JOIN dated_services ON start_date <= week_start + 6 AND end_date >= week_start
    JOIN trips USING (service_id)
    JOIN routes USING (route_id)
    JOIN placed_pairs USING (trip_id)
    WHERE route_short_name IS NOT NULL AND travel_time IS NOT NULL AND from_loc_code != to_loc_code
    GROUP BY ALL
)
SELECT * EXCLUDE (route_short_name, runs, mean), count(*) AS number_of_routes,
       floor(sum(runs))::BIGINT AS number_of_trips_per_day,
       greatest(round_even(round(min(mean), 9), 0), 1)::BIGINT AS travel_time_min,
       greatest(round_even(round(max(mean), 9), 0), 1)::BIGINT AS travel_time_max,
       greatest(round_even(round(median(mean), 9), 0), 1)::BIGINT AS travel_time_median
FROM (SELECT * EXCLUDE (flags, runs, mean), median(runs) AS runs, avg(mean) AS mean FROM patterns GROUP BY ALL)
GROUP BY ALL
