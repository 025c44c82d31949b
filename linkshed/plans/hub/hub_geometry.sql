-- uses: locality_centroids
SELECT feature_id, feature.loc_code, feature.locality, centroid_lon, centroid_lat, geom
FROM localities feature JOIN locality_centroids USING (feature_id)
WHERE feature.locality = 'Orvane City'
ORDER BY feature_id
LIMIT 1
