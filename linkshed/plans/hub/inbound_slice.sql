-- uses: inbound_links
SELECT * EXCLUDE (route_type, hub) FROM inbound_links WHERE day = 'Weekday'
