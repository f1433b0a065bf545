-- Mean observed retention per cleaned acquisition channel and period over signup cohorts.
WITH first_copy AS (
  SELECT user_id, event_ts FROM app_events WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1
),
months AS (
  SELECT DISTINCT user_id, date_trunc('month', event_ts)::DATE AS month FROM first_copy
  WHERE event_ts >= TIMESTAMP '2024-01-01' AND event_ts < TIMESTAMP '2025-01-01'
),
users AS (
  SELECT user_id, date_trunc('month', signup_ts)::DATE AS cohort,
         regexp_replace(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), '\s+', '_', 'g') AS channel
  FROM app_users
),
sizes AS (SELECT cohort, channel, count(*) AS n FROM users GROUP BY ALL),
active AS (
  SELECT u.cohort, u.channel, datediff('month', u.cohort, m.month) AS period, count(*) AS a
  FROM users u JOIN months m USING (user_id) GROUP BY ALL
),
cells AS (
  SELECT s.channel, p.range AS period, coalesce(a.a, 0) / s.n AS retention
  FROM sizes s CROSS JOIN range(12) p
  LEFT JOIN active a ON a.cohort = s.cohort AND a.channel IS NOT DISTINCT FROM s.channel AND a.period = p.range
  WHERE s.cohort + to_months(CAST(p.range AS INTEGER)) <= DATE '2024-12-01'
)
SELECT channel, CAST(period AS INTEGER) AS period, avg(retention) AS retention, CAST(count(*) AS BIGINT) AS cohorts
FROM cells GROUP BY channel, period
