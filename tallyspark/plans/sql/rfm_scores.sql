-- Recency, frequency and monetary quartile scores (4 best) per customer from settled card
-- purchases (one row per txn_id, euro amounts); a value on a cut point takes the lower score.
WITH ledger AS (
  SELECT DISTINCT ON (txn_id) txn_id, user_id, txn_ts, txn_type, status,
         coalesce(amount_eur, CASE WHEN upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) = 'EUR' THEN amount END) AS amt
  FROM card_txns
),
per_user AS (
  SELECT user_id, (epoch_us(TIMESTAMP '2025-01-01') - epoch_us(max(txn_ts))) / 8.64e10 AS recency_days,
         CAST(count(*) AS BIGINT) AS frequency, CAST(sum(CAST(amt AS DECIMAL(38, 10))) AS DOUBLE) AS monetary
  FROM ledger WHERE amt IS NOT NULL AND status = 'settled' AND txn_type = 'card_purchase'
  GROUP BY user_id
),
cuts AS (
  SELECT quantile_cont(recency_days, [0.25, 0.5, 0.75]) AS r, quantile_cont(frequency, [0.25, 0.5, 0.75]) AS f,
         quantile_cont(monetary, [0.25, 0.5, 0.75]) AS m
  FROM per_user
),
scored AS (
  SELECT p.*,
         CAST(CASE WHEN recency_days < r[1] THEN 4 WHEN recency_days < r[2] THEN 3 WHEN recency_days < r[3] THEN 2 ELSE 1 END AS INTEGER) AS r,
         CAST(CASE WHEN frequency <= f[1] THEN 1 WHEN frequency <= f[2] THEN 2 WHEN frequency <= f[3] THEN 3 ELSE 4 END AS INTEGER) AS f,
         CAST(CASE WHEN monetary <= m[1] THEN 1 WHEN monetary <= m[2] THEN 2 WHEN monetary <= m[3] THEN 3 ELSE 4 END AS INTEGER) AS m
  FROM per_user p CROSS JOIN cuts
)
SELECT user_id, recency_days, frequency, monetary, r, f, m, r + f + m AS rfm,
       CASE WHEN r + f + m >= 10 THEN 'champions' WHEN r + f + m >= 7 THEN 'loyal'
            WHEN r + f + m >= 5 THEN 'at_risk' ELSE 'lost' END AS segment
FROM scored
