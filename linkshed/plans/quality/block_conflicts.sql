-- uses: timed_trips, service_dates
WITH runs AS (
    SELECT * FROM timed_trips JOIN trips USING (trip_id) JOIN service_dates USING (service_id)
)
SELECT block_id, b.service_id, b.trip_id, a.trip_id AS earlier_trip_id,
       least(a.end_secs, b.end_secs) - b.start_secs AS overlap_secs, service_date AS first_date
FROM runs a JOIN runs b USING (block_id, service_date)
WHERE (a.start_secs, a.trip_id) < (b.start_secs, b.trip_id) AND b.start_secs < a.end_secs
QUALIFY row_number() OVER (PARTITION BY b.trip_id ORDER BY a.end_secs DESC, a.trip_id DESC, service_date) = 1
