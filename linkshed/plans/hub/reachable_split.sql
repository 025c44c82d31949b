-- uses: inbound_links
SELECT mode, locality, locality_code, weekend, travel_time_median, travel_time_median <= 30 AS reachable
FROM inbound_links
WHERE weekday = 1 AND mode IN ('Bus', 'Rail')
