-- uses: od_by_mode
SELECT * REPLACE (
    floor(number_of_trips_per_day)::BIGINT AS number_of_trips_per_day,
    greatest(round_even(round(travel_time_min, 9), 0), 1)::BIGINT AS travel_time_min,
    greatest(round_even(round(travel_time_max, 9), 0), 1)::BIGINT AS travel_time_max,
    greatest(round_even(round(travel_time_median, 9), 0), 1)::BIGINT AS travel_time_median
)
FROM od_by_mode
WHERE from_loc_code != to_loc_code
