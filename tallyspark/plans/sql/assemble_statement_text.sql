-- One text per statement file: its non-empty pages in order, each under a page marker.
SELECT file,
       string_agg('--- Page ' || page || ' ---' || chr(10) || text, chr(10) || chr(10) ORDER BY page) AS text,
       CAST(count(*) AS BIGINT) AS n_pages
FROM statement_pages
WHERE text IS NOT NULL AND regexp_replace(text, '^\s+|\s+$', '', 'g') <> ''
GROUP BY file
