-- Monthly and yearly value of each onboarding experiment's lift: 50,000 installs a month,
-- reach to the step before the primary one, downstream conversion to first_tx, value 85,
-- cost 100,000.
WITH t AS {{conversion_test}},
f AS {{onboarding_funnel_report}},
steps AS (SELECT * FROM (VALUES ('app_install', 0), ('registration', 1), ('kyc_start', 2), ('kyc_complete', 3),
                                ('card_ordered', 4), ('first_tx', 5)) AS s(step, idx)),
e AS (
  SELECT e.experiment_id, steps.idx AS primary_idx
  FROM experiments e JOIN steps ON steps.step = regexp_extract(e.primary_metric, '^(.*)_([0-9]+)d$', 1)
  WHERE e.kind = 'onboarding'
),
conv AS (SELECT step_index, step_pct / 100.0 AS c FROM f WHERE step_index >= 1),
m AS (
  SELECT e.experiment_id,
         coalesce(product(c) FILTER (WHERE conv.step_index < e.primary_idx), 1.0) AS reach,
         coalesce(product(c) FILTER (WHERE conv.step_index > e.primary_idx), 1.0) AS downstream
  FROM e CROSS JOIN conv GROUP BY e.experiment_id
)
SELECT t.experiment_id, t.abs_lift, 50000 * reach * t.abs_lift * downstream * 85.0 AS monthly_eur,
       12 * 50000 * reach * t.abs_lift * downstream * 85.0 AS annual_eur,
       12 * 50000 * reach * t.abs_lift * downstream * 85.0 / 100000.0 AS roi
FROM t JOIN m USING (experiment_id)
