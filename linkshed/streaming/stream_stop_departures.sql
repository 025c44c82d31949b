-- uses: boardable_departures
SELECT stop_id, secs // 3600 AS departure_hour,
       sum(monday + tuesday + wednesday + thursday + friday)::BIGINT AS weekday_departures,
       sum(saturday + sunday)::BIGINT AS weekend_departures
FROM boardable_departures
GROUP BY ALL
