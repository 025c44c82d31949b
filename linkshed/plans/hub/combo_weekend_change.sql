-- uses: inbound_links, locality_mode_combo
SELECT mode_combo, nullif(count(DISTINCT locality) FILTER (day = 'Weekday'), 0) AS weekday_localities,
       nullif(count(DISTINCT locality) FILTER (day = 'Weekend'), 0) AS weekend_localities,
       round_even(1000 * (weekday_localities - weekend_localities) / weekday_localities, 0) / 10 AS pct_diff
FROM inbound_links JOIN locality_mode_combo USING (locality)
GROUP BY mode_combo
