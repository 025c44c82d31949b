-- Every edge of every ring. Ring 1 of a part is its outline.
WITH parts AS (
    SELECT feature_id, loc_code, unnest(geom) AS rings, generate_subscripts(geom, 1) AS part FROM localities
), rings AS (
    SELECT * EXCLUDE (rings), unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_number FROM parts
)
SELECT * EXCLUDE (tail, head), tail[1] AS x1, tail[2] AS y1, head[1] AS x2, head[2] AS y2
FROM (SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS tail, unnest(ring[2:]) AS head FROM rings)
