-- uses: placed_pairs, route_trips
WITH boardings AS (
    SELECT from_loc_code AS loc_code, from_locality AS locality, trip_id, min(departs) AS secs
    FROM placed_pairs JOIN route_trips USING (trip_id)
    WHERE wednesday = 1 AND to_locality = 'Orvane City' AND from_locality != 'Orvane City' AND departs IS NOT NULL
      AND pickup_from IS DISTINCT FROM 1 AND drop_off_to IS DISTINCT FROM 1
    GROUP BY ALL
)
SELECT loc_code, locality, count(*) AS trip_count, min(secs) AS first_secs, max(secs) AS last_secs,
       max(gap) AS max_gap_secs
FROM (SELECT *, secs - lag(secs) OVER (PARTITION BY loc_code, locality ORDER BY secs) AS gap FROM boardings)
GROUP BY ALL
