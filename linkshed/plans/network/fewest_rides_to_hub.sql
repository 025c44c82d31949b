-- uses: linked_codes, weekday_service
WITH RECURSIVE reached (loc_code, rides) USING KEY (loc_code) AS (
    SELECT loc_code, 0 FROM linked_codes WHERE is_hub
    UNION ALL
    SELECT DISTINCT from_loc_code, rides + 1
    FROM reached JOIN weekday_service ON to_loc_code = loc_code
    WHERE from_loc_code NOT IN (SELECT loc_code FROM recurring.reached)
)
SELECT loc_code, rides FROM linked_codes LEFT JOIN reached USING (loc_code)
