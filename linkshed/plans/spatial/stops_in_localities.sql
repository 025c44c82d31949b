-- A ray heading north is tested against every edge of every polygon whose bounding box holds the stop.
-- uses: boundary_edges, normalize_boundaries
WITH boxes AS (
    SELECT feature_id, part, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north
    FROM boundary_edges
    GROUP BY ALL
), tests AS (
    SELECT *, (x2 - x1) * (stop_lat - y1) - (stop_lon - x1) * (y2 - y1) AS side
    FROM stops
    JOIN boxes ON stop_lon BETWEEN west AND east AND stop_lat BETWEEN south AND north
    JOIN boundary_edges USING (feature_id, part)
), inside AS (
    SELECT DISTINCT stop_id, feature_id
    FROM tests
    GROUP BY stop_id, feature_id, part
    HAVING count_if((x1 > stop_lon) != (x2 > stop_lon) AND (side < 0) = (x2 > x1)) % 2 = 1
       AND NOT bool_or(side = 0 AND stop_lon BETWEEN least(x1, x2) AND greatest(x1, x2)
                                AND stop_lat BETWEEN least(y1, y2) AND greatest(y1, y2))
)
SELECT stop_id, feature_id, loc_code, locality
FROM stops LEFT JOIN (inside JOIN normalize_boundaries USING (feature_id)) USING (stop_id)
