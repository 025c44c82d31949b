-- uses: service_dates
WITH running AS (
    SELECT service_date, count(*) AS trip_count, count(DISTINCT service_id) AS service_count
    FROM service_dates JOIN trips USING (service_id)
    GROUP BY ALL
), all_dates AS (
    SELECT unnest(generate_series(min(service_date), max(service_date), INTERVAL 1 DAY))::DATE AS service_date
    FROM running
), counted AS (
    SELECT service_date, coalesce(service_count, 0) AS service_count, coalesce(trip_count, 0) AS trip_count
    FROM all_dates LEFT JOIN running USING (service_date)
)
SELECT *, median(trip_count) OVER (PARTITION BY isodow(service_date)) AS typical_trips,
       trip_count / nullif(typical_trips, 0) AS share_of_typical
FROM counted
