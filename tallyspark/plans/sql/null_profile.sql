-- Rows, Spark type name and missing values (null, or NaN in floating columns) per column
-- of the user, event and ledger tables.
WITH counts AS (
  SELECT 'app_users' AS table_name, 'user_id' AS column_name, count(*) AS row_count,
         count(*) FILTER (WHERE user_id IS NULL) AS missing FROM app_users
  UNION ALL
  SELECT 'app_users' AS table_name, 'signup_ts' AS column_name, count(*) AS row_count,
         count(*) FILTER (WHERE signup_ts IS NULL) AS missing FROM app_users
  UNION ALL
  SELECT 'app_users' AS table_name, 'channel' AS column_name, count(*) AS row_count,
         count(*) FILTER (WHERE channel IS NULL) AS missing FROM app_users
  UNION ALL
  SELECT 'app_users' AS table_name, 'device' AS column_name, count(*) AS row_count,
         count(*) FILTER (WHERE device IS NULL) AS missing FROM app_users
  UNION ALL
  SELECT 'app_users' AS table_name, 'age_group' AS column_name, count(*) AS row_count,
         count(*) FILTER (WHERE age_group IS NULL) AS missing FROM app_users
  UNION ALL
  SELECT 'app_users' AS table_name, 'country' AS column_name, count(*) AS row_count,
         count(*) FILTER (WHERE country IS NULL) AS missing FROM app_users
  UNION ALL
  SELECT 'app_users' AS table_name, 'marketing_opt_in' AS column_name, count(*) AS row_count,
         count(*) FILTER (WHERE marketing_opt_in IS NULL) AS missing FROM app_users
  UNION ALL
  SELECT 'app_users' AS table_name, 'referrer_user_id' AS column_name, count(*) AS row_count,
         count(*) FILTER (WHERE referrer_user_id IS NULL) AS missing FROM app_users
  UNION ALL
  SELECT 'app_events' AS table_name, 'event_id' AS column_name, count(*) AS row_count,
         count(*) FILTER (WHERE event_id IS NULL) AS missing FROM app_events
  UNION ALL
  SELECT 'app_events' AS table_name, 'user_id' AS column_name, count(*) AS row_count,
         count(*) FILTER (WHERE user_id IS NULL) AS missing FROM app_events
  UNION ALL
  SELECT 'app_events' AS table_name, 'event_name' AS column_name, count(*) AS row_count,
         count(*) FILTER (WHERE event_name IS NULL) AS missing FROM app_events
  UNION ALL
  SELECT 'app_events' AS table_name, 'event_ts' AS column_name, count(*) AS row_count,
         count(*) FILTER (WHERE event_ts IS NULL) AS missing FROM app_events
  UNION ALL
  SELECT 'app_events' AS table_name, 'received_ts' AS column_name, count(*) AS row_count,
         count(*) FILTER (WHERE received_ts IS NULL) AS missing FROM app_events
  UNION ALL
  SELECT 'app_events' AS table_name, 'platform' AS column_name, count(*) AS row_count,
         count(*) FILTER (WHERE platform IS NULL) AS missing FROM app_events
  UNION ALL
  SELECT 'app_events' AS table_name, 'app_version' AS column_name, count(*) AS row_count,
         count(*) FILTER (WHERE app_version IS NULL) AS missing FROM app_events
  UNION ALL
  SELECT 'app_events' AS table_name, 'value_eur' AS column_name, count(*) AS row_count,
         count(*) FILTER (WHERE value_eur IS NULL OR isnan(value_eur)) AS missing FROM app_events
  UNION ALL
  SELECT 'app_events' AS table_name, 'props' AS column_name, count(*) AS row_count,
         count(*) FILTER (WHERE props IS NULL) AS missing FROM app_events
  UNION ALL
  SELECT 'card_txns' AS table_name, 'txn_id' AS column_name, count(*) AS row_count,
         count(*) FILTER (WHERE txn_id IS NULL) AS missing FROM card_txns
  UNION ALL
  SELECT 'card_txns' AS table_name, 'user_id' AS column_name, count(*) AS row_count,
         count(*) FILTER (WHERE user_id IS NULL) AS missing FROM card_txns
  UNION ALL
  SELECT 'card_txns' AS table_name, 'txn_ts' AS column_name, count(*) AS row_count,
         count(*) FILTER (WHERE txn_ts IS NULL) AS missing FROM card_txns
  UNION ALL
  SELECT 'card_txns' AS table_name, 'booking_date' AS column_name, count(*) AS row_count,
         count(*) FILTER (WHERE booking_date IS NULL) AS missing FROM card_txns
  UNION ALL
  SELECT 'card_txns' AS table_name, 'txn_type' AS column_name, count(*) AS row_count,
         count(*) FILTER (WHERE txn_type IS NULL) AS missing FROM card_txns
  UNION ALL
  SELECT 'card_txns' AS table_name, 'status' AS column_name, count(*) AS row_count,
         count(*) FILTER (WHERE status IS NULL) AS missing FROM card_txns
  UNION ALL
  SELECT 'card_txns' AS table_name, 'amount' AS column_name, count(*) AS row_count,
         count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) AS missing FROM card_txns
  UNION ALL
  SELECT 'card_txns' AS table_name, 'currency' AS column_name, count(*) AS row_count,
         count(*) FILTER (WHERE currency IS NULL) AS missing FROM card_txns
  UNION ALL
  SELECT 'card_txns' AS table_name, 'amount_eur' AS column_name, count(*) AS row_count,
         count(*) FILTER (WHERE amount_eur IS NULL OR isnan(amount_eur)) AS missing FROM card_txns
  UNION ALL
  SELECT 'card_txns' AS table_name, 'merchant_category' AS column_name, count(*) AS row_count,
         count(*) FILTER (WHERE merchant_category IS NULL) AS missing FROM card_txns
  UNION ALL
  SELECT 'card_txns' AS table_name, 'merchant_name' AS column_name, count(*) AS row_count,
         count(*) FILTER (WHERE merchant_name IS NULL) AS missing FROM card_txns
),
types AS (
  SELECT table_name, column_name,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                        WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
                        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS type
  FROM information_schema.columns
)
SELECT c.table_name, c.column_name, t.type, CAST(c.row_count AS BIGINT) AS row_count, CAST(c.missing AS BIGINT) AS missing,
       100.0 * c.missing / c.row_count AS missing_pct
FROM counts c JOIN types t USING (table_name, column_name)
