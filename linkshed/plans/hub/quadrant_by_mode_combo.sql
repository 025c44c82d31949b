-- uses: inbound_links, accessibility_quadrants
WITH combos AS (
    SELECT locality_code, string_agg(mode, ' + ' ORDER BY mode) || if(count(*) = 1, ' Only', '') AS mode_combo
    FROM (SELECT DISTINCT locality, locality_code, mode FROM inbound_links WHERE weekday = 1 AND mode IS NOT NULL)
    GROUP BY locality, locality_code
)
SELECT mode_combo, quadrant, count(DISTINCT locality_code) AS locality_count
FROM accessibility_quadrants JOIN combos USING (locality_code)
GROUP BY ALL
