-- uses: labelled_links
SELECT hub, mode, budget::INT AS minutes,
       count(DISTINCT locality) FILTER (travel_time_median <= budget) AS localities_within,
       100 * localities_within / count(DISTINCT locality) AS percentage
FROM (SELECT *, unnest(generate_series(0, 60, 5)) AS budget FROM labelled_links WHERE weekday = 1 AND mode IS NOT NULL)
GROUP BY hub, mode, budget
