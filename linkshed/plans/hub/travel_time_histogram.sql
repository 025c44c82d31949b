-- uses: inbound_links
SELECT mode, travel_time_median // 5 * 5 AS bin_start, count(*) AS link_count
FROM inbound_links
WHERE weekday = 1 AND mode IS NOT NULL
GROUP BY ALL
