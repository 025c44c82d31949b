-- uses: dated_services, od_by_route
WITH trip_sets AS (
    SELECT route_short_name,
           list(trip_id ORDER BY trip_id) FILTER (start_date <= '2026-01-11' AND end_date >= '2026-01-05') AS old_trips,
           list(trip_id ORDER BY trip_id) FILTER (start_date <= '2026-01-18' AND end_date >= '2026-01-12') AS new_trips
    FROM trips JOIN routes USING (route_id) JOIN dated_services USING (service_id)
    WHERE route_short_name IS NOT NULL AND trip_id IN (SELECT trip_id FROM stop_times)
    GROUP BY ALL
)
SELECT route_short_name,
       CASE WHEN old_trips IS NULL THEN 'added' WHEN new_trips IS NULL THEN 'removed'
            WHEN old_trips = new_trips THEN 'kept' ELSE 'rebuilt'
       END AS outcome,
       count(number_of_trips) AS stored_rows, coalesce(sum(number_of_trips), 0) AS stored_trips
FROM trip_sets LEFT JOIN od_by_route USING (route_short_name)
WHERE old_trips IS NOT NULL OR new_trips IS NOT NULL
GROUP BY ALL
