-- uses: inbound_links
SELECT DISTINCT mode, travel_time_median, count(*) OVER (PARTITION BY mode, travel_time_median) AS link_count,
       cume_dist() OVER (PARTITION BY mode ORDER BY travel_time_median) AS proportion
FROM inbound_links
WHERE weekday = 1 AND mode IS NOT NULL
