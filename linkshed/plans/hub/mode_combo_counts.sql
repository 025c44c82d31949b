-- uses: locality_mode_combo
SELECT mode_combo, count(*) AS locality_count, count(*) / sum(count(*)) OVER () AS share,
       rank() OVER (ORDER BY count(*) DESC)::INT AS count_rank
FROM locality_mode_combo
GROUP BY mode_combo
