-- uses: shared_mode_gap, reachable_split, locality_centroids
SELECT 'mode_gap' AS map_name, count(centroid_lon) AS point_count,
       avg(centroid_lon) AS centre_lon, avg(centroid_lat) AS centre_lat
FROM shared_mode_gap JOIN locality_centroids ON loc_code = locality_code
UNION ALL
SELECT 'reachable_bus', count(centroid_lon), median(centroid_lon), median(centroid_lat)
FROM reachable_split JOIN locality_centroids ON loc_code = locality_code
WHERE reachable AND mode = 'Bus'
UNION ALL
SELECT 'reachable_rail', count(centroid_lon), median(centroid_lon), median(centroid_lat)
FROM reachable_split JOIN locality_centroids ON loc_code = locality_code
WHERE reachable AND mode = 'Rail'
