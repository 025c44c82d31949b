-- uses: order_trip_calls
WITH calls AS (
    SELECT trip_id, call_number, stop_id, stop_sequence,
           coalesce(arrival_time_secs, departure_time_secs) AS arrives,
           coalesce(departure_time_secs, arrival_time_secs) AS departs
    FROM order_trip_calls
), timed AS (
    SELECT * FROM calls WHERE arrives IS NOT NULL
), estimates AS (
    SELECT p.*,
           a.departs + floor(
               (b.arrives - a.departs)::BIGINT * (p.call_number - a.call_number) / (b.call_number - a.call_number)
           )::INT AS estimate
    FROM calls p
    ASOF LEFT JOIN timed a ON a.trip_id = p.trip_id AND p.call_number > a.call_number
    ASOF LEFT JOIN timed b ON b.trip_id = p.trip_id AND p.call_number < b.call_number
)
SELECT trip_id, call_number, stop_id, stop_sequence, coalesce(arrives, estimate) AS arrival_time_secs,
       coalesce(departs, estimate) AS departure_time_secs, arrives IS NULL AND estimate IS NOT NULL AS estimated
FROM estimates
