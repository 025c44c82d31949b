-- uses: all_hubs_quadrants
SELECT DISTINCT hub, time_threshold, trips_threshold FROM all_hubs_quadrants
