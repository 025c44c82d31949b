-- uses: linked_codes, weekday_service
WITH RECURSIVE reached (loc_code, best) USING KEY (loc_code) AS (
    SELECT loc_code, [0, 0]::BIGINT[] FROM linked_codes WHERE is_hub
    UNION ALL
    SELECT from_loc_code, offer
    FROM (
        SELECT from_loc_code, min([best[1] + fastest_minutes + if(best[2] > 0, 5, 0), best[2] + 1]) AS offer
        FROM reached JOIN weekday_service ON to_loc_code = loc_code
        GROUP BY ALL
    ) LEFT JOIN recurring.reached known ON known.loc_code = from_loc_code
    WHERE known.best IS NULL OR offer < known.best
)
SELECT loc_code, best[1] AS minutes, best[2]::INT AS rides FROM linked_codes LEFT JOIN reached USING (loc_code)
