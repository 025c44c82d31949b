-- uses: normalize_boundaries
SELECT * FROM normalize_boundaries
