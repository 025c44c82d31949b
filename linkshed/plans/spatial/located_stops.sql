-- The stops with a valid position, and the unit vector from the Earth's centre towards each.
SELECT stop_id, stop_lon AS lon, stop_lat AS lat,
       [cos(radians(lat)) * cos(radians(lon)), cos(radians(lat)) * sin(radians(lon)), sin(radians(lat))] AS direction
FROM stops
WHERE abs(stop_lat) <= 90 AND abs(stop_lon) <= 180 AND (stop_lat != 0 OR stop_lon != 0)
