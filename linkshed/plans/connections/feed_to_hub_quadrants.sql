-- uses: transit_summary
WITH modes AS (
    SELECT from_locality AS locality, if(from_locality = to_locality, to_loc_code, from_loc_code) AS code, route_type,
           sum(number_of_trips_per_day) AS runs, median(travel_time_median) AS typical
    FROM transit_summary
    WHERE to_locality = 'Orvane City' AND weekday = 1 AND route_type IN (0, 2, 3, 4)
    GROUP BY ALL
), classed AS (
    SELECT locality, min(code) AS locality_code, sum(runs)::BIGINT AS total_weekday_trips,
           min(typical)::DOUBLE AS fastest_travel_time, median(fastest_travel_time) OVER () AS time_threshold,
           median(total_weekday_trips::DOUBLE) OVER () AS trips_threshold,
           if(fastest_travel_time <= time_threshold, 'Fast', 'Slow') || ' + '
               || if(total_weekday_trips >= trips_threshold, 'Frequent', 'Infrequent') AS quadrant
    FROM modes
    GROUP BY locality
)
SELECT *, (dense_rank() OVER (ORDER BY quadrant) - 1)::INT AS quadrant_code FROM classed
