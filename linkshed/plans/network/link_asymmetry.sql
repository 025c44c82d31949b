WITH directed AS (
    SELECT route_type, least(from_loc_code, to_loc_code) AS code_a, greatest(from_loc_code, to_loc_code) AS code_b,
           from_loc_code, sum(number_of_trips_per_day)::BIGINT AS runs, min(travel_time_median) AS fastest
    FROM published_links
    WHERE weekday = 1
    GROUP BY ALL
)
SELECT route_type, code_a, code_b, coalesce(ab.runs, 0) AS trips_ab, coalesce(ba.runs, 0) AS trips_ba,
       ab.fastest AS minutes_ab, ba.fastest AS minutes_ba, ab.runs IS NULL OR ba.runs IS NULL AS one_way
FROM (SELECT * FROM directed WHERE from_loc_code = code_a) ab
FULL JOIN (SELECT * FROM directed WHERE from_loc_code = code_b) ba USING (route_type, code_a, code_b)
