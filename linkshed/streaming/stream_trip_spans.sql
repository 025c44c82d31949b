-- uses: order_trip_calls
SELECT trip_id, count(DISTINCT stop_sequence) AS call_count,
       first(stop_id ORDER BY call_number) AS first_stop_id, last(stop_id ORDER BY call_number) AS last_stop_id,
       first(departure_time_secs ORDER BY call_number) AS start_secs,
       last(arrival_time_secs ORDER BY call_number) AS end_secs,
       if(end_secs < start_secs, 0, end_secs - start_secs) AS duration_secs
FROM order_trip_calls
GROUP BY trip_id
