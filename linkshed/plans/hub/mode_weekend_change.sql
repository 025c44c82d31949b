-- uses: inbound_links
SELECT mode, nullif(count(DISTINCT locality) FILTER (day = 'Weekday'), 0) AS weekday_localities,
       nullif(count(DISTINCT locality) FILTER (day = 'Weekend'), 0) AS weekend_localities,
       100 * (weekday_localities - weekend_localities) / weekday_localities AS pct_drop
FROM inbound_links
WHERE mode IS NOT NULL
GROUP BY mode
