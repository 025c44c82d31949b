WITH lines AS (
    SELECT source, text, place, line, trim(line, concat(' ', chr(9), chr(11), chr(12), chr(13))) AS content
    FROM (
        SELECT *, unnest(string_split(text, chr(10))) AS line,
            generate_subscripts(string_split(text, chr(10)), 1) AS place
        FROM (SELECT DISTINCT source, text FROM documents)
    )
),
sites AS (SELECT source, count(DISTINCT coalesce(text, '')) AS pages FROM documents GROUP BY source),
judged AS (
    SELECT lines.*, count(DISTINCT text) OVER (PARTITION BY lines.source, content) AS n_pages,
        content != '' AND n_pages >= 3 AND n_pages / pages > 0.05::DOUBLE AS dropped
    FROM lines JOIN sites ON lines.source IS NOT DISTINCT FROM sites.source
),
cleaned AS (
    SELECT source, text, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS kept,
        count(*) AS n_lines, count(*) FILTER (dropped) AS n_lines_removed
    FROM judged GROUP BY source, text
)
SELECT doc_id, d.source, kept AS text, coalesce(n_lines, 0) AS n_lines, coalesce(n_lines_removed, 0) AS n_lines_removed
FROM documents AS d LEFT JOIN cleaned AS c ON d.source IS NOT DISTINCT FROM c.source AND d.text = c.text
