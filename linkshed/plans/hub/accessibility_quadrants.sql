-- uses: all_hubs_quadrants
SELECT * EXCLUDE (hub) FROM all_hubs_quadrants WHERE hub = 'Orvane City'
