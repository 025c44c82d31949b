-- uses: linked_codes
WITH RECURSIVE joined (a, b) AS (
    SELECT DISTINCT unnest([from_loc_code, to_loc_code]), unnest([to_loc_code, from_loc_code]) FROM published_links
), reached (loc_code, origin) AS (
    SELECT loc_code, loc_code FROM linked_codes
    UNION
    SELECT b, origin FROM reached JOIN joined ON a = loc_code WHERE origin < b
)
SELECT loc_code, component, count(*) OVER (PARTITION BY component) AS component_size,
       bool_or(is_hub) OVER (PARTITION BY component) AS has_hub
FROM (SELECT loc_code, min(origin) AS component FROM reached GROUP BY ALL) JOIN linked_codes USING (loc_code)
