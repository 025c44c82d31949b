-- uses: inbound_links
SELECT locality, string_agg(mode, ' + ' ORDER BY mode) || if(count(*) = 1, ' Only', '') AS mode_combo
FROM (SELECT DISTINCT locality, mode FROM inbound_links WHERE mode IS NOT NULL)
GROUP BY locality
