-- uses: transit_summary
SELECT route_type, from_loc_code, to_loc_code, from_locality, to_locality, weekday, weekend,
       CASE WHEN a.number_of_routes IS NULL THEN 'inserted'
            WHEN b.number_of_routes IS NULL THEN 'deleted'
            WHEN a.number_of_routes = b.number_of_routes AND a.number_of_trips_per_day = b.number_of_trips_per_day
             AND a.travel_time_min = b.travel_time_min AND a.travel_time_max = b.travel_time_max
             AND a.travel_time_median = b.travel_time_median THEN 'unchanged'
            ELSE 'updated'
       END AS change,
       a.number_of_trips_per_day AS old_trips, b.number_of_trips_per_day AS new_trips,
       a.travel_time_median AS old_minutes, b.travel_time_median AS new_minutes
FROM published_links a
FULL JOIN transit_summary b USING (route_type, from_loc_code, to_loc_code, from_locality, to_locality, weekday, weekend)
