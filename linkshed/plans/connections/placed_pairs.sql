-- Every pair of calls, once for each coded locality of either stop.
-- uses: call_pairs, stops_in_localities
SELECT call_pairs.*, a.loc_code AS from_loc_code, b.loc_code AS to_loc_code,
       a.locality AS from_locality, b.locality AS to_locality
FROM call_pairs
JOIN stops_in_localities a ON a.stop_id = from_stop_id
JOIN stops_in_localities b ON b.stop_id = to_stop_id
WHERE a.loc_code IS NOT NULL AND b.loc_code IS NOT NULL
