-- Monthly card spend per merchant under one spelling of its name.
WITH t AS (
    SELECT DISTINCT txn_id, user_id, date_trunc('month', txn_ts)::DATE AS month,
           nullif(trim(regexp_replace(nfc_normalize(lower(merchant_name)), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')), '') AS merchant,
           coalesce(amount_eur, CASE WHEN upper(trim(currency)) = 'EUR' THEN amount END) AS eur
    FROM card_txns WHERE txn_type = 'card_purchase' AND status = 'settled'
), b AS (
    SELECT *, min(month) OVER (PARTITION BY merchant, user_id) AS first_month FROM t WHERE eur IS NOT NULL
)
SELECT merchant, month, count(*) AS purchases, count(DISTINCT user_id) AS customers,
       count(DISTINCT CASE WHEN month > first_month THEN user_id END) AS returning_customers, sum(eur) AS spend_eur
FROM b GROUP BY merchant, month
