-- Monthly retention of signup cohorts per arm of each onboarding experiment.
WITH u AS (
  SELECT x.experiment_id, x.user_id, x.arm, date_trunc('month', a.signup_ts)::DATE AS cohort
  FROM {{experiment_units}} x JOIN experiments e USING (experiment_id) JOIN app_users a USING (user_id) WHERE e.kind = 'onboarding'
),
act AS (
  SELECT DISTINCT user_id, date_trunc('month', event_ts)::DATE AS month FROM app_events
  WHERE user_id IS NOT NULL AND event_ts >= '2024-01-01' AND event_ts < '2025-01-01'
),
g AS (
  SELECT u.*, range::INT AS period, (u.cohort + to_months(range::INT))::DATE AS month, a.user_id IS NOT NULL AS active
  FROM u CROSS JOIN range(12) LEFT JOIN act a ON a.user_id = u.user_id AND a.month = u.cohort + to_months(range::INT)
),
c AS (
  SELECT experiment_id, cohort, period, count(*) FILTER (WHERE arm = 'control') AS cn, count(*) FILTER (WHERE arm = 'treatment') AS tn,
         CASE WHEN month <= DATE '2024-12-01' THEN count(*) FILTER (WHERE arm = 'control' AND active) END AS ca,
         CASE WHEN month <= DATE '2024-12-01' THEN count(*) FILTER (WHERE arm = 'treatment' AND active) END AS ta
  FROM g GROUP BY experiment_id, cohort, period, month
)
SELECT experiment_id, cohort, period, cn AS control_users, tn AS treatment_users, ca AS control_active, ta AS treatment_active,
       ca / nullif(cn, 0) AS control_retention, ta / nullif(tn, 0) AS treatment_retention, 100 * (ta / nullif(tn, 0) - ca / nullif(cn, 0)) AS lift_points
FROM c
