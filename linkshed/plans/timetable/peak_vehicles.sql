-- uses: timed_trips, route_trips
WITH runs AS (
    SELECT * FROM timed_trips JOIN route_trips USING (trip_id) WHERE wednesday = 1
), starts AS (
    SELECT route_short_name, a.trip_id, a.start_secs, a.end_secs, count(*) AS running
    FROM runs a JOIN runs b USING (route_short_name)
    WHERE b.start_secs <= a.start_secs AND a.start_secs < b.end_secs
    GROUP BY ALL
)
SELECT route_short_name, max(running) AS peak_vehicles,
       first(start_secs ORDER BY running DESC, start_secs) AS first_peak_secs,
       sum(end_secs - start_secs) / 3600 AS vehicle_hours
FROM starts
GROUP BY ALL
