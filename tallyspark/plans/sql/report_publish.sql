-- Manifest of the published report: rows of the funnel step table, the experiment readout
-- and the customer RFM table, their total, the table count, title and author.
WITH t AS (
  SELECT 'funnel' AS name, (SELECT count(*) FROM {{onboarding_funnel_report}}) AS row_count
  UNION ALL SELECT 'experiments', (SELECT count(*) FROM {{experiment_readout}})
  UNION ALL SELECT 'customer_rfm', (SELECT count(*) FROM {{rfm_scores}})
),
m AS (SELECT name, row_count FROM t UNION ALL SELECT 'total', sum(row_count) FROM t)
SELECT name, CAST(row_count AS BIGINT) AS row_count, CAST(3 AS BIGINT) AS table_count,
       'Product analytics report' AS title, 'analytics' AS author
FROM m
