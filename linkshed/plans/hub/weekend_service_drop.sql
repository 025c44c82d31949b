-- uses: inbound_links
WITH modes AS (
    SELECT locality, locality_code, mode, sum(weekday * number_of_trips_per_day)::BIGINT AS mode_weekday_trips,
           sum((1 - weekday) * number_of_trips_per_day)::BIGINT AS mode_weekend_trips
    FROM inbound_links
    WHERE mode IS NOT NULL
    GROUP BY ALL
)
SELECT *, mode_weekday_trips - mode_weekend_trips AS mode_drop,
       round_even(1000 * greatest(mode_drop, 0) / nullif(mode_weekday_trips, 0), 0) / 10 AS mode_pct_drop,
       (sum(mode_weekday_trips) OVER (PARTITION BY locality))::BIGINT AS weekday_trips,
       (sum(mode_weekend_trips) OVER (PARTITION BY locality))::BIGINT AS weekend_trips,
       weekday_trips - weekend_trips AS total_drop,
       round_even(1000 * greatest(total_drop, 0) / nullif(weekday_trips, 0), 0) / 10 AS pct_drop
FROM modes
