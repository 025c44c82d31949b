-- uses: boardable_departures
SELECT stop_id, count(*) AS departures, min(secs) AS first_secs, max(secs) AS last_secs,
       median(gap)::DOUBLE AS median_gap_secs, max(gap) AS max_gap_secs,
       sum(gap::BIGINT * gap) / nullif(2 * sum(gap), 0) AS expected_wait_secs
FROM (
    SELECT *, secs - lag(secs) OVER (PARTITION BY stop_id ORDER BY secs) AS gap
    FROM boardable_departures
    WHERE wednesday = 1
)
GROUP BY ALL
