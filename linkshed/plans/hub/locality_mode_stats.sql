-- uses: inbound_links
SELECT locality, locality_code, mode, day, sum(number_of_trips_per_day)::BIGINT AS trips,
       median(travel_time_median::DOUBLE) AS minutes
FROM inbound_links
WHERE mode IS NOT NULL
GROUP BY ALL
