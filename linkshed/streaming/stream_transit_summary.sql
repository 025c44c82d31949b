-- uses: transit_summary
SELECT * FROM transit_summary
