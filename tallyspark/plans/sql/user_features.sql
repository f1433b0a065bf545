-- Six behavioural features and monthly revenue per user, from settled ledger rows (one
-- per txn_id, euro amounts), balance snapshots, login events and the current plan.
WITH ledger AS (
  SELECT DISTINCT ON (txn_id) txn_id, user_id, txn_type, status,
         coalesce(amount_eur, CASE WHEN upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) = 'EUR' THEN amount END) AS amt
  FROM card_txns
),
settled AS (SELECT * FROM ledger WHERE amt IS NOT NULL AND status = 'settled'),
tx AS (
  SELECT user_id,
         count(*) FILTER (WHERE txn_type = 'card_purchase') AS n_buy,
         avg(amt) FILTER (WHERE txn_type = 'card_purchase') AS avg_buy,
         count(*) FILTER (WHERE txn_type = 'p2p_out') AS n_p2p,
         sum(CAST(amt AS DECIMAL(38, 10))) FILTER (WHERE txn_type IN ('fx_fee', 'atm_fee', 'plan_fee')) AS rev
  FROM settled GROUP BY user_id
),
sav AS (
  SELECT user_id, avg(savings_balance_eur) AS savings
  FROM (SELECT DISTINCT user_id, snapshot_date, savings_balance_eur FROM balance_snapshots)
  WHERE savings_balance_eur IS NOT NULL AND NOT isnan(savings_balance_eur) GROUP BY user_id
),
logins AS (
  SELECT user_id, count(*) AS n FROM (
    SELECT user_id, regexp_replace(lower(regexp_replace(event_name, '^\s+|\s+$', '', 'g')), '\s+', '_', 'g') AS name
    FROM app_events WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1
  ) WHERE name = 'login' GROUP BY user_id
),
dim AS {{user_dimension_upsert}},
base AS (
  SELECT u.user_id, datediff('month', date_trunc('month', u.signup_ts), DATE '2024-12-01') + 1 AS months,
         (epoch_us(TIMESTAMP '2025-01-01') - epoch_us(u.signup_ts)) / 8.64e10 AS tenure_days
  FROM app_users u
)
SELECT b.user_id,
       coalesce(tx.n_buy, 0) / b.months AS monthly_tx_count,
       coalesce(tx.avg_buy, 0.0) AS avg_tx_value_eur,
       coalesce(sav.savings, 0.0) AS savings_balance_eur,
       coalesce(logins.n, 0) / (b.tenure_days / 7) AS logins_per_week,
       coalesce(tx.n_p2p, 0) / b.months AS p2p_transfers_month,
       b.tenure_days,
       CAST(coalesce(tx.rev, 0) AS DOUBLE) / b.months AS monthly_revenue,
       dim.current_plan <> 'free' AS is_premium
FROM base b LEFT JOIN tx USING (user_id) LEFT JOIN sav USING (user_id) LEFT JOIN logins USING (user_id)
JOIN dim USING (user_id)
