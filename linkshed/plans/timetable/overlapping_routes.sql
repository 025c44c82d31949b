-- uses: weekly_timetable
WITH served AS (
    SELECT *, count(*) OVER (PARTITION BY route) AS size
    FROM (SELECT DISTINCT route_short_name AS route, stop_id FROM weekly_timetable WHERE stop_id IS NOT NULL)
)
SELECT a.route AS route_a, b.route AS route_b, count(*) AS shared_stops,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM served a JOIN served b USING (stop_id)
WHERE a.route < b.route
GROUP BY a.route, b.route, a.size, b.size
HAVING similarity >= 0.25
