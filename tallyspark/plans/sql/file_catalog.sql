-- Size and page count of each document when stored as one UTF-8 text file.
SELECT file, coalesce(octet_length(encode(string_agg(text, chr(10) ORDER BY page))), 0)::BIGINT AS size_bytes, count(*) AS page_count
FROM statement_pages GROUP BY file
