-- uses: order_trip_calls
WITH windows AS (
    SELECT trip_id, headway_secs,
           [list_dot_product(try_cast(string_split(clock, ':') AS DOUBLE[])[:3], [3600, 60, 1])::INT
            FOR clock IN [start_time, end_time]
            IF regexp_full_match(clock, ' *[0-9]{1,3}:[0-9]{1,3}:[0-9]{1,3} *')] AS secs
    FROM frequencies
), runs AS (
    SELECT DISTINCT trip_id, unnest(range(secs[1], secs[2], headway_secs))::INT AS run_start_secs
    FROM windows
    WHERE len(secs) = 2 AND headway_secs > 0
), anchors AS (
    SELECT trip_id, first(departure_time_secs ORDER BY call_number) AS anchor
    FROM order_trip_calls
    WHERE departure_time_secs IS NOT NULL
    GROUP BY ALL
), shifted AS (
    SELECT *, [own + if(own < anchor - 43200, 86400, 0) + run_start_secs - anchor
               FOR own IN [arrival_time_secs, departure_time_secs]] AS secs
    FROM runs JOIN anchors USING (trip_id) JOIN trips USING (trip_id) JOIN order_trip_calls USING (trip_id)
)
SELECT trip_id, run_start_secs, call_number, route_id, service_id, stop_id,
       if(secs[1] >= 0, secs[1], NULL) AS arrival_time_secs, if(secs[2] >= 0, secs[2], NULL) AS departure_time_secs
FROM shifted
