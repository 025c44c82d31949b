-- The first departure and last arrival, in call order, of each trip that takes time.
-- uses: order_trip_calls
WITH ends AS (
    SELECT trip_id, any_value(departure_time_secs ORDER BY call_number) AS start_secs,
           any_value(arrival_time_secs ORDER BY call_number DESC) AS last_secs
    FROM order_trip_calls
    GROUP BY ALL
)
SELECT trip_id, start_secs, last_secs + if(last_secs < start_secs - 43200, 86400, 0) AS end_secs
FROM ends
WHERE start_secs < end_secs
