SELECT from_loc_code, to_loc_code, sum(number_of_trips_per_day)::BIGINT AS weekday_trips,
       min(travel_time_median) AS fastest_minutes
FROM published_links
WHERE weekday = 1
GROUP BY ALL
