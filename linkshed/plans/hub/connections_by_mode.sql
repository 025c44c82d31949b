-- uses: inbound_links
WITH counts (mode, day, locality_count) AS (
    SELECT mode, day, count(DISTINCT locality) FROM inbound_links WHERE mode IS NOT NULL GROUP BY mode, day
    UNION ALL SELECT mode, 'All', count(DISTINCT locality) FROM inbound_links WHERE mode IS NOT NULL GROUP BY mode
    UNION ALL SELECT 'All', day, count(DISTINCT locality) FROM inbound_links GROUP BY day
    UNION ALL SELECT 'All', 'All', count(DISTINCT locality) FROM inbound_links
)
SELECT *, rank() OVER (PARTITION BY mode = 'All', day = 'All' ORDER BY locality_count DESC)::INT AS count_rank
FROM counts
