-- uses: inbound_links
SELECT count(DISTINCT locality_code) FILTER (travel_time_median <= 30) AS localities_within,
       count(DISTINCT locality_code) AS localities_total, localities_within / nullif(localities_total, 0) AS share
FROM inbound_links
WHERE weekday = 1
