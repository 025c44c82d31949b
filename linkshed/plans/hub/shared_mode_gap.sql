-- uses: inbound_links
WITH gaps AS (
    SELECT locality, locality_code, median(travel_time_median::DOUBLE) FILTER (mode = 'Bus') AS bus_minutes,
           median(travel_time_median::DOUBLE) FILTER (mode = 'Rail') AS rail_minutes,
           bus_minutes - rail_minutes AS bus_minus_rail
    FROM inbound_links
    WHERE weekday = 1
    GROUP BY locality, locality_code
)
SELECT *, coalesce((bus_minus_rail - min(bus_minus_rail) OVER ())
                   / nullif(max(bus_minus_rail) OVER () - min(bus_minus_rail) OVER (), 0), 0.5) AS gap_score
FROM gaps
WHERE bus_minus_rail IS NOT NULL
