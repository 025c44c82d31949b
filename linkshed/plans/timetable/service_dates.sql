-- uses: dated_services
WITH regular AS (
    SELECT service_id, service_date::DATE AS service_date
    FROM (SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS service_date FROM dated_services)
    WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)] = 1
), exceptions AS (
    SELECT service_id, try_strptime(exception_date, '%Y%m%d')::DATE AS service_date, exception_type
    FROM calendar_dates
    WHERE regexp_full_match(exception_date, '[0-9]{8}') AND service_date IS NOT NULL
), remaining AS (
    (SELECT * FROM regular UNION SELECT service_id, service_date FROM exceptions WHERE exception_type = 1)
    EXCEPT SELECT service_id, service_date FROM exceptions WHERE exception_type = 2
)
SELECT service_id, service_date, regular.service_id IS NULL AS added
FROM remaining LEFT JOIN regular USING (service_id, service_date)
