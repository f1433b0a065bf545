-- Onboarding funnel per arm of each onboarding experiment, with per-step lift.
WITH u AS {{experiment_units}},
flags AS {{funnel_user_flags}},
j AS (
  SELECT u.experiment_id, u.arm, coalesce(f0, 0) AS f0, coalesce(f1, 0) AS f1, coalesce(f2, 0) AS f2,
         coalesce(f3, 0) AS f3, coalesce(f4, 0) AS f4, coalesce(f5, 0) AS f5
  FROM u JOIN experiments e USING (experiment_id) LEFT JOIN flags USING (user_id)
  WHERE e.kind = 'onboarding'
),
s AS (
  SELECT experiment_id, arm, st.range AS step_index,
         CASE st.range WHEN 0 THEN f0 WHEN 1 THEN f1 WHEN 2 THEN f2 WHEN 3 THEN f3 WHEN 4 THEN f4 ELSE f5 END AS hit
  FROM j CROSS JOIN range(6) st
),
a AS (
  SELECT experiment_id, step_index,
         sum(hit) FILTER (WHERE arm = 'control') AS cu, sum(hit) FILTER (WHERE arm = 'treatment') AS tu,
         count(*) FILTER (WHERE arm = 'control') AS cn, count(*) FILTER (WHERE arm = 'treatment') AS tn
  FROM s GROUP BY experiment_id, step_index
)
SELECT experiment_id, CAST(step_index AS INTEGER) AS step_index, CAST(coalesce(cu, 0) AS BIGINT) AS control_users,
       CAST(coalesce(tu, 0) AS BIGINT) AS treatment_users,
       CASE WHEN cn > 0 THEN cu / cn END AS control_rate, CASE WHEN tn > 0 THEN tu / tn END AS treatment_rate,
       100.0 * (CASE WHEN tn > 0 THEN tu / tn END - CASE WHEN cn > 0 THEN cu / cn END) AS lift_points
FROM a
