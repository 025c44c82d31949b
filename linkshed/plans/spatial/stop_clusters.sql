-- uses: walk_transfers
WITH RECURSIVE joined (a, b) AS (
    SELECT stop_a, stop_b FROM walk_transfers WHERE distance_m <= 150
    UNION ALL
    SELECT stop_id, parent_station FROM stops WHERE parent_station IN (SELECT stop_id FROM stops)
), reached (stop_id, origin) AS (
    SELECT stop_id, stop_id FROM stops
    UNION
    SELECT b, origin
    FROM reached JOIN (SELECT a, b FROM joined UNION SELECT b, a FROM joined) ON a = stop_id
    WHERE origin < b
)
SELECT stop_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY stop_id
