-- Welch tests of each experiment's guardrail metrics with a one-sided harm verdict
-- (churn is harmful when higher, revenue when lower).
WITH u AS {{experiment_units}},
g AS (SELECT experiment_id, unnest(guardrail_metrics) AS metric FROM experiments),
vals AS (
  SELECT g.experiment_id, g.metric, u.arm,
         CASE g.metric WHEN 'churn_30d' THEN CAST(u.churn_30d AS DOUBLE) WHEN 'revenue_30d_eur' THEN u.revenue_30d_eur END AS v
  FROM g JOIN u USING (experiment_id)
),
m AS (
  SELECT experiment_id, metric,
         count(v) FILTER (WHERE arm = 'control') AS nc, count(v) FILTER (WHERE arm = 'treatment') AS nt,
         avg(v) FILTER (WHERE arm = 'control') AS mc, avg(v) FILTER (WHERE arm = 'treatment') AS mt,
         var_samp(v) FILTER (WHERE arm = 'control') AS vc, var_samp(v) FILTER (WHERE arm = 'treatment') AS vt
  FROM vals GROUP BY experiment_id, metric
),
w AS (
  SELECT *, mt - mc AS diff, nc >= 2 AND nt >= 2 AND (vc > 0 OR vt > 0) AS ok,
         vt / nt AS a, vc / nc AS b
  FROM m
),
s AS (
  SELECT *, CASE WHEN ok THEN diff / sqrt(a + b) END AS welch_t,
         CASE WHEN ok THEN (a + b) * (a + b) / (a * a / (nt - 1) + b * b / (nc - 1)) END AS dof
  FROM w
),
t_inputs AS (SELECT welch_t AS t, dof AS v FROM s),
t_tail AS {{_t_two_sided}},
r AS (
  SELECT s.experiment_id, s.metric, s.mc AS mean_control, s.mt AS mean_treatment, s.diff,
         s.welch_t, s.dof, tt.p AS p_two,
         CASE WHEN tt.p IS NULL THEN NULL
              WHEN (s.metric = 'churn_30d' AND s.welch_t > 0) OR (s.metric = 'revenue_30d_eur' AND s.welch_t < 0)
                THEN tt.p / 2 ELSE 1 - tt.p / 2 END AS p_harm
  FROM s LEFT JOIN t_tail tt ON tt.t = s.welch_t AND tt.v = s.dof
)
SELECT *, p_harm < 0.05 AS violated,
       NOT coalesce(bool_or(p_harm < 0.05) OVER (PARTITION BY experiment_id), false) AS all_clear
FROM r
