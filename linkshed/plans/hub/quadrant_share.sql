-- uses: accessibility_quadrants
SELECT quadrant, count(*) AS locality_count, count(*) / sum(count(*)) OVER () AS share
FROM accessibility_quadrants
GROUP BY quadrant
