-- uses: stops_in_localities, weekly_timetable
SELECT loc_code, count(DISTINCT stop_id) AS stop_count, count(DISTINCT calls.stop_id) AS served_stops,
       count(DISTINCT route_short_name) AS route_count,
       coalesce(sum(monday + tuesday + wednesday + thursday + friday + saturday + sunday), 0)::BIGINT AS weekly_calls
FROM (SELECT DISTINCT loc_code FROM localities WHERE loc_code IS NOT NULL)
LEFT JOIN (SELECT DISTINCT loc_code, stop_id FROM stops_in_localities) USING (loc_code)
LEFT JOIN weekly_timetable calls USING (stop_id)
GROUP BY loc_code
