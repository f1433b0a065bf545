-- Mean observed retention per current plan, side of the 2024-07 cutoff and period.
WITH first_copy AS (
  SELECT user_id, event_ts FROM app_events WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1
),
months AS (
  SELECT DISTINCT user_id, date_trunc('month', event_ts)::DATE AS month FROM first_copy
  WHERE event_ts >= TIMESTAMP '2024-01-01' AND event_ts < TIMESTAMP '2025-01-01'
),
dim AS {{user_dimension_upsert}},
users AS (SELECT user_id, date_trunc('month', signup_ts)::DATE AS cohort, current_plan AS plan FROM dim),
sizes AS (SELECT cohort, plan, count(*) AS n FROM users GROUP BY ALL),
active AS (
  SELECT u.cohort, u.plan, datediff('month', u.cohort, m.month) AS period, count(*) AS a
  FROM users u JOIN months m USING (user_id) GROUP BY ALL
),
cells AS (
  SELECT s.plan, CASE WHEN s.cohort < DATE '2024-07-01' THEN 'pre' ELSE 'post' END AS side,
         p.range AS period, coalesce(a.a, 0) / s.n AS retention
  FROM sizes s CROSS JOIN range(12) p
  LEFT JOIN active a ON a.cohort = s.cohort AND a.plan = s.plan AND a.period = p.range
  WHERE s.cohort + to_months(CAST(p.range AS INTEGER)) <= DATE '2024-12-01'
)
SELECT plan, side, CAST(period AS INTEGER) AS period, avg(retention) AS retention,
       CAST(count(*) AS BIGINT) AS complete_cohorts
FROM cells GROUP BY plan, side, period
