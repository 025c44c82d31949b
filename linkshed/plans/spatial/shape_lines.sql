WITH points AS (
    SELECT DISTINCT shape_id, shape_pt_sequence AS place, shape_pt_lat AS lat, shape_pt_lon AS lon,
           [cos(radians(lat)) * cos(radians(lon)), cos(radians(lat)) * sin(radians(lon)),
            sin(radians(lat))] AS direction
    FROM shapes
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND (lat != 0 OR lon != 0)
), steps AS (
    SELECT *, lag(direction) OVER (PARTITION BY shape_id ORDER BY place, lat, lon) AS previous FROM points
)
SELECT shape_id, count(*)::INT AS point_count,
       coalesce(sum(2 * 6371 * asin(list_distance(direction, previous) / 2)), 0) AS length_km,
       list([lon, lat] ORDER BY place, lat, lon) AS line
FROM steps
GROUP BY shape_id
