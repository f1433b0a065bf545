-- Printed statement amounts against booked ledger amounts, per user and month.
WITH texts AS (
    SELECT DISTINCT user_id, date_trunc('month', statement_month)::DATE AS month, statement_month, line_no,
           regexp_replace(amount_text, '[\s\p{Z}]|€|EUR', '', 'g') AS bare
    FROM statement_lines
), lines AS (
    SELECT user_id, month, TRY_CAST(CASE WHEN bare SIMILAR TO '.*[.,].*'
               THEN replace(replace(regexp_extract(bare, '^(.*)[.,]', 1), '.', ''), ',', '') || '.' || regexp_extract(bare, '([^.,]*)$', 1)
               ELSE bare END AS DECIMAL(30, 6)) AS eur
    FROM texts
), s AS (
    SELECT user_id, month, count(*) AS n, count(*) - count(eur) AS unread, coalesce(sum(eur), 0) AS eur FROM lines GROUP BY ALL
), txns AS (
    SELECT DISTINCT txn_id, user_id, date_trunc('month', booking_date)::DATE AS month,
           coalesce(amount_eur, CASE WHEN upper(trim(currency)) = 'EUR' THEN amount END)::DECIMAL(30, 6) AS eur
    FROM card_txns WHERE booking_date IS NOT NULL
), l AS (
    SELECT user_id, month, count(*) AS n, count(*) - count(eur) AS unpriced, coalesce(sum(eur), 0) AS eur FROM txns GROUP BY ALL
)
SELECT user_id, month, coalesce(s.n, 0) AS statement_lines, coalesce(s.unread, 0) AS unreadable_lines, round(coalesce(s.eur, 0), 2)::DOUBLE AS statement_eur,
       coalesce(l.n, 0) AS ledger_txns, coalesce(l.unpriced, 0) AS unpriced_txns, round(coalesce(l.eur, 0), 2)::DOUBLE AS ledger_eur,
       round(coalesce(s.eur, 0) - coalesce(l.eur, 0), 2)::DOUBLE AS difference_eur,
       CASE WHEN s.n IS NULL THEN 'missing_statement' WHEN l.n IS NULL THEN 'missing_ledger'
            WHEN round(coalesce(s.eur, 0) - coalesce(l.eur, 0), 2) = 0 THEN 'balanced' ELSE 'different' END AS status
FROM s FULL JOIN l USING (user_id, month)
