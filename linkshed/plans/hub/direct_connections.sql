-- uses: inbound_links
SELECT locality_code, locality, sum(number_of_routes)::BIGINT AS number_of_routes
FROM inbound_links
WHERE weekday = 1
GROUP BY ALL
