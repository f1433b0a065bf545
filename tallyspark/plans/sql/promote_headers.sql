-- Body rows of every statement table with data rows, under its cleaned header row.
WITH tables AS (
  SELECT file, page, table_no FROM statement_rows GROUP BY file, page, table_no HAVING max(row_no) > 0
),
seq AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY file ORDER BY page, table_no) AS INTEGER) AS table_seq FROM tables
),
hdr AS (
  SELECT file, page, table_no,
         list_transform(cells, lambda x, i: CASE WHEN x IS NULL OR x = '' THEN 'Column_' || (i - 1)
                                              ELSE regexp_replace(x, '^\s+|\s+$', '', 'g') END) AS header
  FROM statement_rows WHERE row_no = 0
)
SELECT r.file, r.page, s.table_seq, r.row_no, h.header, r.cells
FROM statement_rows r JOIN seq s USING (file, page, table_no)
LEFT JOIN hdr h USING (file, page, table_no)
WHERE r.row_no > 0
