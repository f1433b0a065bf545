-- The step losing most users and the step with the lowest step conversion (earliest on ties).
WITH f AS {{onboarding_funnel_report}},
d AS (SELECT step_index, step, drop_off FROM f WHERE step_index >= 1 ORDER BY drop_off DESC, step_index LIMIT 1),
l AS (SELECT step_index, step, step_pct FROM f WHERE step_index >= 1 AND step_pct IS NOT NULL
      ORDER BY step_pct ASC, step_index LIMIT 1)
SELECT d.step_index AS drop_step_index, d.step AS drop_step, d.drop_off AS drop_users,
       l.step_index AS low_step_index, l.step AS low_step, l.step_pct AS low_pct
FROM d FULL JOIN l ON TRUE
