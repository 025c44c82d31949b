-- uses: labelled_links
SELECT * EXCLUDE (route_type, hub, locality, locality_code),
       if(from_locality = 'Orvane City', to_locality, from_locality) AS locality,
       if(from_locality = 'Orvane City', to_loc_code, from_loc_code) AS locality_code
FROM labelled_links
WHERE 'Orvane City' IN (from_locality, to_locality)
