-- uses: labelled_links
WITH modes AS (
    SELECT hub, locality, locality_code AS code, mode, sum(number_of_trips_per_day) AS runs,
           median(travel_time_median) AS typical
    FROM labelled_links
    WHERE weekday = 1 AND mode IS NOT NULL
    GROUP BY ALL
), classed AS (
    SELECT hub, locality, min(code) AS locality_code, sum(runs)::BIGINT AS total_weekday_trips,
           min(typical)::DOUBLE AS fastest_travel_time,
           median(fastest_travel_time) OVER (PARTITION BY hub) AS time_threshold,
           median(total_weekday_trips::DOUBLE) OVER (PARTITION BY hub) AS trips_threshold,
           if(fastest_travel_time <= time_threshold, 'Fast', 'Slow') || ' + '
               || if(total_weekday_trips >= trips_threshold, 'Frequent', 'Infrequent') AS quadrant
    FROM modes
    GROUP BY hub, locality
)
SELECT *, (dense_rank() OVER (PARTITION BY hub ORDER BY quadrant) - 1)::INT AS quadrant_code FROM classed
