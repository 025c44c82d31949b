-- Every link with its labels, seen from its destination as the hub.
SELECT *, to_locality AS hub,
       CASE route_type WHEN 0 THEN 'Tram' WHEN 2 THEN 'Rail' WHEN 3 THEN 'Bus' WHEN 4 THEN 'Ferry' END AS mode,
       if(weekday = 1, 'Weekday', 'Weekend') AS day, from_locality AS locality,
       if(from_locality = to_locality, to_loc_code, from_loc_code) AS locality_code
FROM published_links
