-- uses: shared_mode_gap
SELECT * EXCLUDE (gap_score),
       CASE WHEN bus_minus_rail = 0 THEN 'Bus and Train have same time'
            ELSE format('{} is faster by {} min', if(bus_minus_rail < 0, 'Bus', 'Train'),
                        round_even(abs(bus_minus_rail), 0)::BIGINT)
       END AS faster_text
FROM shared_mode_gap
