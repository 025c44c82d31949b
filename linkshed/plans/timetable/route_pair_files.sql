-- uses: stop_pairs
SELECT route_short_name, count(*) AS pair_count, count(DISTINCT trip_id) AS trip_count,
       count(*) - count(travel_time) AS untimed_pairs, sum(travel_time) AS total_minutes
FROM stop_pairs
GROUP BY ALL
