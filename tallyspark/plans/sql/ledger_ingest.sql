-- One ledger row per txn_id with a euro amount (amount_eur, else the amount of euro rows).
WITH t AS (
  SELECT DISTINCT ON (txn_id) *, upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) AS cur FROM card_txns
),
f AS (SELECT *, coalesce(amount_eur, CASE WHEN cur = 'EUR' THEN amount END) AS amount_eur_final FROM t)
SELECT txn_id, user_id, txn_ts, booking_date, txn_type, status, cur AS currency, amount_eur_final,
       txn_type IN ('fx_fee', 'atm_fee', 'plan_fee') AS is_revenue
FROM f WHERE amount_eur_final IS NOT NULL
