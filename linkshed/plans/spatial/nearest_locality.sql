-- uses: located_stops, stops_in_localities, boundary_edges
WITH lost AS (
    SELECT * FROM located_stops
    WHERE stop_id NOT IN (SELECT stop_id FROM stops_in_localities WHERE loc_code IS NOT NULL)
), gaps AS (
    SELECT stop_id, feature_id, loc_code, x2 - x1 AS dx, y2 - y1 AS dy,
           least(greatest(((lon - x1) * dx + (lat - y1) * dy) / nullif(dx * dx + dy * dy, 0), 0), 1) AS along,
           sqrt((x1 + along * dx - lon) ** 2 + (y1 + along * dy - lat) ** 2) AS gap
    FROM lost JOIN boundary_edges ON lat BETWEEN least(y1, y2) - 0.02 AND greatest(y1, y2) + 0.02
    WHERE loc_code IS NOT NULL
), tied AS (
    SELECT stop_id, feature_id, loc_code, if(min(gap) < 1e-11, 0, min(gap)) AS distance_deg
    FROM gaps
    WHERE gap <= 0.01
    GROUP BY stop_id, feature_id, loc_code
    QUALIFY distance_deg <= min(distance_deg) OVER (PARTITION BY stop_id) + 1e-11
)
SELECT stop_id, feature_id, loc_code, distance_deg
FROM lost LEFT JOIN tied USING (stop_id)
QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY feature_id) = 1
