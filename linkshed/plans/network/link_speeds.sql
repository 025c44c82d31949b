-- uses: locality_centroids, weekday_service
WITH centres AS (
    SELECT loc_code, radians(sum(area_sq_deg * centroid_lon) / sum(area_sq_deg)) AS lon,
           radians(sum(area_sq_deg * centroid_lat) / sum(area_sq_deg)) AS lat
    FROM locality_centroids
    WHERE area_sq_deg IS NOT NULL
    GROUP BY ALL
)
SELECT weekday_service.*,
       2 * 6371 * asin(sqrt(
           pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)
       )) AS distance_km,
       60 * distance_km / fastest_minutes AS speed_kmh
FROM weekday_service
LEFT JOIN centres a ON a.loc_code = from_loc_code
LEFT JOIN centres b ON b.loc_code = to_loc_code
