-- uses: call_pairs, route_trips
SELECT DISTINCT trip_id, from_stop_id, to_stop_id, departs, arrives
FROM call_pairs JOIN route_trips USING (trip_id)
WHERE route_short_name IS NOT NULL AND wednesday = 1
  AND from_stop_id IS NOT NULL AND to_stop_id IS NOT NULL AND arrives >= departs
