-- uses: located_stops
SELECT a.stop_id AS stop_a, b.stop_id AS stop_b,
       2 * 6371000 * asin(list_distance(a.direction, b.direction) / 2) AS distance_m
FROM located_stops a JOIN located_stops b ON b.lat BETWEEN a.lat - 0.004 AND a.lat + 0.004
WHERE a.stop_id < b.stop_id AND distance_m <= 400
