-- Pooled Student t-test of revenue between arms, raw and covariate-adjusted.
WITH a AS {{cuped_adjust}},
long AS (
  SELECT experiment_id, arm, 'raw' AS version, y AS v FROM a
  UNION ALL SELECT experiment_id, arm, 'adjusted', y_adj FROM a
),
m AS (
  SELECT experiment_id, version,
         count(v) FILTER (WHERE arm = 'control') AS nc, count(v) FILTER (WHERE arm = 'treatment') AS nt,
         avg(v) FILTER (WHERE arm = 'control') AS mc, avg(v) FILTER (WHERE arm = 'treatment') AS mt,
         var_samp(v) FILTER (WHERE arm = 'control') AS vc, var_samp(v) FILTER (WHERE arm = 'treatment') AS vt
  FROM long GROUP BY experiment_id, version
),
s AS (
  SELECT *, CASE WHEN nc >= 2 AND nt >= 2 THEN sqrt(((nt - 1) * vt + (nc - 1) * vc) / (nt + nc - 2)) END AS sp FROM m
),
r AS (
  SELECT experiment_id, version, CASE WHEN sp > 0 THEN mt - mc END AS diff,
         CASE WHEN sp > 0 THEN (mt - mc) / (sp * sqrt(1.0 / nt + 1.0 / nc)) END AS t, nt + nc - 2 AS dof
  FROM s
),
t_inputs AS (SELECT t, CAST(dof AS DOUBLE) AS v FROM r),
t_tail AS {{_t_two_sided}}
SELECT r.experiment_id, r.version, r.diff, r.t, tt.p AS p_value
FROM r LEFT JOIN t_tail tt ON tt.t = r.t AND tt.v = CAST(r.dof AS DOUBLE)
