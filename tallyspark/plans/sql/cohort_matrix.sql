-- Share of each signup-month cohort active (any event, one copy per event_id, event time
-- in 2024) in calendar month cohort + period; months after 2024-12 are unobserved.
WITH first_copy AS (
  SELECT user_id, event_ts FROM app_events WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1
),
months AS (
  SELECT DISTINCT user_id, date_trunc('month', event_ts)::DATE AS month FROM first_copy
  WHERE event_ts >= TIMESTAMP '2024-01-01' AND event_ts < TIMESTAMP '2025-01-01'
),
users AS (SELECT user_id, date_trunc('month', signup_ts)::DATE AS cohort FROM app_users),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM users GROUP BY cohort),
grid AS (SELECT cohort, cohort_size, p.range AS period FROM sizes CROSS JOIN range(12) p),
active AS (
  SELECT u.cohort, datediff('month', u.cohort, m.month) AS period, count(*) AS n
  FROM users u JOIN months m USING (user_id) GROUP BY 1, 2
)
SELECT g.cohort, g.period::INTEGER AS period, g.cohort_size::BIGINT AS cohort_size,
       CASE WHEN g.cohort + to_months(g.period::INTEGER) <= DATE '2024-12-01' THEN coalesce(a.n, 0) END::BIGINT AS active,
       (CASE WHEN g.cohort + to_months(g.period::INTEGER) <= DATE '2024-12-01' THEN coalesce(a.n, 0) END)::DOUBLE
         / g.cohort_size AS retention
FROM grid g LEFT JOIN active a ON a.cohort = g.cohort AND a.period = g.period
