-- Chi-square test of each funnel transition across the values of each dimension (2 x K,
-- Yates when K = 2), Holm-corrected over all rows as one family.
WITH flags AS {{funnel_user_flags}},
long AS (
  SELECT 'channel' AS dimension, channel AS value, f0, f1, f2, f3, f4, f5 FROM flags WHERE channel IS NOT NULL
  UNION ALL SELECT 'device', device, f0, f1, f2, f3, f4, f5 FROM flags WHERE device IS NOT NULL
  UNION ALL SELECT 'age_group', age_group, f0, f1, f2, f3, f4, f5 FROM flags WHERE age_group IS NOT NULL
),
pairs AS (
  SELECT dimension, value, 1 AS step_index, f0 AS prev, f1 AS cur FROM long
  UNION ALL SELECT dimension, value, 2, f1, f2 FROM long
  UNION ALL SELECT dimension, value, 3, f2, f3 FROM long
  UNION ALL SELECT dimension, value, 4, f3, f4 FROM long
  UNION ALL SELECT dimension, value, 5, f4, f5 FROM long
),
per_value AS (
  SELECT dimension, step_index, value, count(*) AS n, sum(cur) AS s FROM pairs WHERE prev = 1
  GROUP BY dimension, step_index, value
),
margins AS (
  SELECT *, sum(n) OVER w AS big_n, sum(s) OVER w AS big_s, count(*) OVER w AS k
  FROM per_value WINDOW w AS (PARTITION BY dimension, step_index)
),
stat AS (
  SELECT dimension, step_index, max(k) AS k, max(big_n) AS big_n, max(big_s) AS big_s,
         sum(CASE WHEN k = 2
                  THEN power(greatest(abs(s - n * big_s / big_n) - 0.5, 0), 2) / (n * big_s / big_n)
                       + power(greatest(abs((n - s) - n * (big_n - big_s) / big_n) - 0.5, 0), 2) / (n * (big_n - big_s) / big_n)
                  ELSE power(s - n * big_s / big_n, 2) / (n * big_s / big_n)
                       + power((n - s) - n * (big_n - big_s) / big_n, 2) / (n * (big_n - big_s) / big_n) END) AS pearson
  FROM margins WHERE big_s > 0 AND big_s < big_n GROUP BY dimension, step_index
),
tests AS (
  SELECT m.dimension, m.step_index, CAST(max(m.k) AS INTEGER) AS n_values,
         coalesce(max(st.pearson), 0.0) AS chi2,
         CAST(CASE WHEN max(st.pearson) IS NULL THEN 0 ELSE max(m.k) - 1 END AS INTEGER) AS dof
  FROM margins m LEFT JOIN stat st USING (dimension, step_index)
  GROUP BY m.dimension, m.step_index HAVING max(m.k) >= 2
),
chi2_inputs AS (SELECT chi2 AS x, dof AS k FROM tests WHERE dof > 0),
chi2_tail AS {{_chi2_tail}},
ranked AS (
  SELECT t.*, CASE WHEN t.dof = 0 THEN 1.0 ELSE c.p END AS p_value,
         row_number() OVER (ORDER BY CASE WHEN t.dof = 0 THEN 1.0 ELSE c.p END, t.dimension, t.step_index) AS rank,
         count(*) OVER () AS m
  FROM tests t LEFT JOIN chi2_tail c ON c.x = t.chi2 AND c.k = t.dof
)
SELECT dimension, CAST(step_index AS INTEGER) AS step_index, n_values, chi2, dof, p_value,
       bool_and(p_value <= 0.05 / (m - rank + 1)) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS holm_reject
FROM ranked
