-- uses: all_hubs_reachability
SELECT * EXCLUDE (hub) FROM all_hubs_reachability WHERE hub = 'Orvane City'
