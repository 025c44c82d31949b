-- The week's distinct timed departures that passengers may board.
-- uses: weekly_timetable
SELECT DISTINCT stop_id, trip_id, departure_time_secs AS secs,
       monday, tuesday, wednesday, thursday, friday, saturday, sunday
FROM weekly_timetable
WHERE stop_id IS NOT NULL AND departure_time_secs IS NOT NULL AND pickup_type IS DISTINCT FROM 1
