-- uses: od_by_route
WITH provided AS (
    SELECT *, count(DISTINCT route_short_name) OVER (PARTITION BY from_loc_code, to_loc_code) AS providers,
           count(DISTINCT route_short_name) OVER (PARTITION BY from_loc_code, to_locality) AS providers_by_name
    FROM od_by_route
    WHERE weekday = 1 AND from_loc_code != to_loc_code
)
SELECT route_short_name, count(DISTINCT (from_loc_code, to_loc_code)) AS connections,
       count(DISTINCT (from_loc_code, to_loc_code)) FILTER (providers = 1) AS sole_connections,
       count(DISTINCT from_loc_code) FILTER (providers_by_name = 1 AND to_locality = 'Orvane City') AS sole_hub_origins
FROM provided
GROUP BY ALL
