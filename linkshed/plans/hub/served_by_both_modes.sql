-- uses: inbound_slice
SELECT *
FROM inbound_slice
WHERE mode IN ('Bus', 'Rail')
  AND locality IN (SELECT locality FROM inbound_slice WHERE mode = 'Bus')
  AND locality IN (SELECT locality FROM inbound_slice WHERE mode = 'Rail')
