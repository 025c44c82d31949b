-- uses: stop_times_typed
SELECT *,
       row_number() OVER (
           PARTITION BY trip_id
           ORDER BY stop_sequence, arrival_time_secs, stop_id, departure_time_secs, pickup_type, drop_off_type
       )::INT AS call_number
FROM stop_times_typed
