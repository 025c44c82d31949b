-- uses: timed_calls
SELECT trip_id, stop_id, stop_sequence, arrival_time_secs, departure_time_secs, pickup_type, drop_off_type
FROM timed_calls
