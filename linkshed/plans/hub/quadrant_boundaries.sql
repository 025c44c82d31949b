-- uses: accessibility_quadrants
SELECT locality_code, accessibility_quadrants.* EXCLUDE (locality_code), feature_id, geom
FROM accessibility_quadrants LEFT JOIN localities ON loc_code = locality_code
