-- uses: route_trips
SELECT route_short_name, max(monday) AS monday, max(tuesday) AS tuesday, max(wednesday) AS wednesday,
       max(thursday) AS thursday, max(friday) AS friday, max(saturday) AS saturday, max(sunday) AS sunday
FROM route_trips
WHERE route_short_name IS NOT NULL
GROUP BY ALL
