-- uses: dated_services
SELECT service_id, DATE '2026-01-12' AS week_start, DATE '2026-01-18' AS week_end,
       monday, tuesday, wednesday, thursday, friday, saturday, sunday,
       greatest(monday, tuesday, wednesday, thursday, friday) AS weekday, greatest(saturday, sunday) AS weekend
FROM dated_services
WHERE start_date <= week_end AND end_date >= week_start
