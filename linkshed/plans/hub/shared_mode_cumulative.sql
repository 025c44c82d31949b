-- uses: shared_mode_gap
SELECT locality, locality_code, bus_minus_rail,
       row_number() OVER (ORDER BY bus_minus_rail, locality, locality_code) AS cum_count,
       100 * cum_count / count(*) OVER () AS cum_percent
FROM shared_mode_gap
