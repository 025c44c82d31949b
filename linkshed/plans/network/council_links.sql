-- uses: weekday_service
WITH councils AS (
    SELECT loc_code, first(council ORDER BY feature_id) AS council
    FROM localities
    WHERE localities.council IS NOT NULL
    GROUP BY loc_code
)
SELECT a.council AS from_council, b.council AS to_council, count(*) AS connections,
       count(DISTINCT from_loc_code) AS origins, max(weekday_trips) AS most_trips,
       min(fastest_minutes) AS fastest_minutes
FROM weekday_service
LEFT JOIN councils a ON a.loc_code = from_loc_code
LEFT JOIN councils b ON b.loc_code = to_loc_code
GROUP BY ALL
