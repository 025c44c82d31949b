-- uses: stop_pairs, stops_in_localities
SELECT stop_pairs.*, a.loc_code AS from_loc_code, a.locality AS from_locality,
       b.loc_code AS to_loc_code, b.locality AS to_locality
FROM stop_pairs
LEFT JOIN stops_in_localities a ON a.stop_id = from_stop_id
LEFT JOIN stops_in_localities b ON b.stop_id = to_stop_id
