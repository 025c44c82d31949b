-- uses: inbound_links
SELECT DISTINCT locality FROM inbound_links
