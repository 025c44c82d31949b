-- uses: route_service_days
SELECT route_short_name, least(monday, tuesday, wednesday, thursday, friday) AS weekday,
       least(saturday, sunday) AS weekend
FROM route_service_days
WHERE weekday = 1 OR weekend = 1
