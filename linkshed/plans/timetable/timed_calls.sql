-- Every call with its clock texts and their seconds.
SELECT *,
       CASE WHEN regexp_full_match(arrival_time, ' *[0-9]{1,3}:[0-9]{1,3}:[0-9]{1,3} *')
            THEN list_dot_product(string_split(arrival_time, ':')::DOUBLE[], [3600, 60, 1])::INT
       END AS arrival_time_secs,
       CASE WHEN regexp_full_match(departure_time, ' *[0-9]{1,3}:[0-9]{1,3}:[0-9]{1,3} *')
            THEN list_dot_product(string_split(departure_time, ':')::DOUBLE[], [3600, 60, 1])::INT
       END AS departure_time_secs
FROM stop_times
