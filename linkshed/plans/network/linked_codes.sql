SELECT loc_code, bool_or(locality = 'Orvane City') AS is_hub
FROM (
    SELECT from_loc_code AS loc_code, from_locality AS locality FROM published_links
    UNION SELECT to_loc_code, to_locality FROM published_links
)
GROUP BY ALL
