-- uses: placed_pairs, service_dates
SELECT service_date, route_type, from_loc_code, to_loc_code, count(*) AS trip_count
FROM (SELECT DISTINCT trip_id, from_loc_code, to_loc_code FROM placed_pairs WHERE from_loc_code != to_loc_code)
JOIN trips USING (trip_id)
JOIN routes USING (route_id)
JOIN service_dates USING (service_id)
WHERE service_date BETWEEN '2026-01-12' AND '2026-01-18'
GROUP BY ALL
