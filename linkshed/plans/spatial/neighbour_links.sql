-- uses: boundary_edges, weekday_service
WITH borders AS (
    SELECT loc_code, list_sort([[x1, y1], [x2, y2]]) AS ends FROM boundary_edges WHERE x1 != x2 OR y1 != y2
), neighbours AS (
    SELECT DISTINCT a.loc_code AS from_loc_code, b.loc_code AS to_loc_code
    FROM borders a JOIN borders b USING (ends)
    WHERE a.loc_code != b.loc_code
)
SELECT from_loc_code, to_loc_code, coalesce(weekday_trips, 0) AS weekday_trips, fastest_minutes
FROM neighbours LEFT JOIN weekday_service USING (from_loc_code, to_loc_code)
