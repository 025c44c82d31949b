WITH gaps AS (
    SELECT from_loc_code, to_loc_code, median(travel_time_median::DOUBLE) FILTER (route_type = 3) AS bus_minutes,
           median(travel_time_median::DOUBLE) FILTER (route_type = 2) AS rail_minutes,
           bus_minutes - rail_minutes AS bus_minus_rail
    FROM published_links
    WHERE weekday = 1
    GROUP BY from_loc_code, to_loc_code
)
SELECT *, row_number() OVER (ORDER BY bus_minus_rail, from_loc_code, to_loc_code) AS cum_count,
       100 * cum_count / count(*) OVER () AS cum_percent
FROM gaps
WHERE bus_minus_rail IS NOT NULL
