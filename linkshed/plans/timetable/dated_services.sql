-- The calendar with real dates, which are null where unreadable.
SELECT * REPLACE (
    if(regexp_full_match(start_date, '[0-9]{8}'), try_strptime(start_date, '%Y%m%d')::DATE, NULL) AS start_date,
    if(regexp_full_match(end_date, '[0-9]{8}'), try_strptime(end_date, '%Y%m%d')::DATE, NULL) AS end_date
)
FROM calendar
