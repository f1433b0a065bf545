-- Per statement file: pages, distinct tables, body rows and empty pages.
WITH p AS (
  SELECT file, count(*) AS n_pages,
         count(*) FILTER (WHERE text IS NULL OR regexp_replace(text, '^\s+|\s+$', '', 'g') = '') AS empty_pages
  FROM statement_pages GROUP BY file
),
t AS (
  SELECT file, count(DISTINCT (page, table_no)) AS n_tables, count(*) FILTER (WHERE row_no > 0) AS n_body_rows
  FROM statement_rows GROUP BY file
)
SELECT coalesce(p.file, t.file) AS file, coalesce(n_pages, 0)::BIGINT AS n_pages, coalesce(n_tables, 0)::BIGINT AS n_tables,
       coalesce(n_body_rows, 0)::BIGINT AS n_body_rows, coalesce(empty_pages, 0)::BIGINT AS empty_pages
FROM p FULL OUTER JOIN t ON p.file = t.file
