-- Pre/post step-change test of retention at months 1, 3 and 6 with cohorts as units:
-- unweighted means, Welch t-test of post against pre, Cohen's d.
WITH v AS {{cohort_values}},
m AS (
  SELECT period,
         count(*) FILTER (WHERE side = 'pre') AS n_pre, count(*) FILTER (WHERE side = 'post') AS n_post,
         avg(retention) FILTER (WHERE side = 'pre') AS mean_pre, avg(retention) FILTER (WHERE side = 'post') AS mean_post,
         var_samp(retention) FILTER (WHERE side = 'pre') AS v_pre, var_samp(retention) FILTER (WHERE side = 'post') AS v_post
  FROM v WHERE period IN (1, 3, 6) GROUP BY period
),
s AS (
  SELECT *, n_pre >= 2 AND n_post >= 2 AS ok, v_post / n_post AS a, v_pre / n_pre AS b,
         ((n_post - 1) * v_post + (n_pre - 1) * v_pre) / (n_post + n_pre - 2) AS pooled
  FROM m
),
w AS (
  SELECT *, CASE WHEN ok AND a + b > 0 THEN (mean_post - mean_pre) / sqrt(a + b) END AS welch_t,
         CASE WHEN ok AND a + b > 0 THEN (a + b) * (a + b) / (a * a / (n_post - 1) + b * b / (n_pre - 1)) END AS dof
  FROM s
),
t_inputs AS (SELECT welch_t AS t, dof AS v FROM w),
t_tail AS {{_t_two_sided}}
SELECT w.period, CAST(n_pre AS BIGINT) AS n_pre, CAST(n_post AS BIGINT) AS n_post, mean_pre, mean_post,
       100.0 * (mean_post - mean_pre) AS lift_points, welch_t, tt.p AS welch_p,
       CASE WHEN NOT ok THEN NULL WHEN pooled > 0 THEN (mean_post - mean_pre) / sqrt(pooled) ELSE 0.0 END AS cohens_d
FROM w LEFT JOIN t_tail tt ON tt.t = w.welch_t AND tt.v = w.dof
