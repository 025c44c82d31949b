-- Every call with every later call of its trip, whether or not the trip runs.
-- uses: order_trip_calls
SELECT trip_id, a.stop_id AS from_stop_id, b.stop_id AS to_stop_id,
       a.pickup_type AS pickup_from, b.drop_off_type AS drop_off_to,
       a.departure_time_secs AS departs, b.arrival_time_secs AS arrives,
       round(if(arrives < departs, 0, arrives - departs) / 60, 2) AS travel_time
FROM order_trip_calls a JOIN order_trip_calls b USING (trip_id)
WHERE a.call_number < b.call_number
