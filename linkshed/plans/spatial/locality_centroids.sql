-- Each ring is a fan of signed triangles from the feature's first vertex.
-- uses: boundary_edges, normalize_boundaries
WITH apexes AS (
    SELECT feature_id, geom[1][1][1][1] AS x0, geom[1][1][1][2] AS y0 FROM localities
), triangles AS (
    SELECT *, ((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0)) / 2 AS signed_area
    FROM boundary_edges JOIN apexes USING (feature_id)
), weighted AS (
    SELECT *, signed_area * if(ring_number = 1, 1, -1)
              * sign(sum(signed_area) OVER (PARTITION BY feature_id, part, ring_number)) AS area
    FROM triangles
), centres AS (
    SELECT feature_id, sum(area) AS area_sq_deg, sum(area * (x0 + x1 + x2) / 3) / sum(area) AS centroid_lon,
           sum(area * (y0 + y1 + y2) / 3) / sum(area) AS centroid_lat
    FROM weighted
    GROUP BY ALL
    HAVING sum(area) > 0
)
SELECT feature_id, loc_code, locality, area_sq_deg, centroid_lon, centroid_lat
FROM normalize_boundaries LEFT JOIN centres USING (feature_id)
