-- uses: direct_connections
SELECT *, rank() OVER (ORDER BY number_of_routes DESC) AS route_rank FROM direct_connections
