-- Each file's longest statement table (first by page and table on ties) with its cleaned header.
WITH tables AS (
  SELECT file, page, table_no, count(*) FILTER (WHERE row_no > 0) AS body
  FROM statement_rows GROUP BY file, page, table_no HAVING max(row_no) > 0
),
chosen AS (
  SELECT file, page, table_no FROM tables
  QUALIFY row_number() OVER (PARTITION BY file ORDER BY body DESC, page, table_no) = 1
),
hdr AS (
  SELECT file, page, table_no,
         list_transform(cells, lambda x, i: CASE WHEN x IS NULL OR x = '' THEN 'Col_' || (i - 1)
                                              ELSE replace(regexp_replace(x, '^\s+|\s+$', '', 'g'), chr(10), ' ') END) AS header
  FROM statement_rows WHERE row_no = 0
),
pages AS (SELECT file, count(*) AS n FROM statement_pages GROUP BY file)
SELECT r.file, r.page, r.table_no, r.row_no, h.header, r.cells, CAST(coalesce(pages.n, 0) AS BIGINT) AS n_pages
FROM statement_rows r JOIN chosen c USING (file, page, table_no)
LEFT JOIN hdr h USING (file, page, table_no)
LEFT JOIN pages USING (file)
WHERE r.row_no > 0
