-- uses: timed_calls
WITH calls AS (
    SELECT *, lag(departure_time_secs IGNORE NULLS) OVER (
        PARTITION BY trip_id ORDER BY stop_sequence, arrival_time_secs, stop_id, departure_time_secs
    ) AS previous_departure
    FROM timed_calls
)
SELECT trip_id, count(*) AS call_count, count(*) - count(DISTINCT stop_sequence) AS repeated_sequences,
       count(*) FILTER (arrival_time IS NOT NULL AND arrival_time_secs IS NULL
                        OR departure_time IS NOT NULL AND departure_time_secs IS NULL) AS unreadable_calls,
       count(*) FILTER (departure_time_secs < arrival_time_secs) AS negative_dwells,
       count(*) FILTER (arrival_time_secs < previous_departure) AS backward_steps
FROM calls
GROUP BY trip_id
HAVING repeated_sequences + unreadable_calls + negative_dwells + backward_steps > 0
