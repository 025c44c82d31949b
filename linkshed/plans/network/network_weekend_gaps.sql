SELECT from_loc_code, count(DISTINCT to_loc_code) FILTER (weekday = 1) AS weekday_destinations,
       count(DISTINCT to_loc_code) FILTER (weekend = 1) AS weekend_destinations,
       count(DISTINCT to_loc_code) FILTER (weekday = 1 OR weekend = 1) - weekend_destinations AS lost_destinations,
       coalesce(sum(number_of_trips_per_day) FILTER (weekday = 1), 0)::BIGINT AS weekday_trips,
       coalesce(sum(number_of_trips_per_day) FILTER (weekend = 1), 0)::BIGINT AS weekend_trips,
       rank() OVER (ORDER BY lost_destinations DESC) AS loss_rank
FROM published_links
GROUP BY from_loc_code
