-- uses: weekday_service
SELECT from_loc_code,
       row_number() OVER (
           PARTITION BY from_loc_code ORDER BY weekday_trips DESC, fastest_minutes, to_loc_code
       )::INT AS place,
       to_loc_code, weekday_trips, fastest_minutes,
       weekday_trips / sum(weekday_trips) OVER (PARTITION BY from_loc_code) AS trip_share
FROM weekday_service
QUALIFY place <= 5
