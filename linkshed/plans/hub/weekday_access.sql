-- uses: accessibility_quadrants
SELECT locality, locality_code, total_weekday_trips, fastest_travel_time FROM accessibility_quadrants
