-- Share of each dimension value's users reaching each step (null is a value).
WITH flags AS {{funnel_user_flags}},
long AS (
  SELECT 'channel' AS dimension, channel AS value, f0, f1, f2, f3, f4, f5 FROM flags
  UNION ALL SELECT 'device', device, f0, f1, f2, f3, f4, f5 FROM flags
  UNION ALL SELECT 'age_group', age_group, f0, f1, f2, f3, f4, f5 FROM flags
),
steps AS (
  SELECT dimension, value, s.step_index,
         CASE s.step_index WHEN 0 THEN f0 WHEN 1 THEN f1 WHEN 2 THEN f2 WHEN 3 THEN f3 WHEN 4 THEN f4 ELSE f5 END AS hit
  FROM long CROSS JOIN (SELECT range AS step_index FROM range(6)) s
)
SELECT dimension, value, CAST(step_index AS INTEGER) AS step_index, CAST(count(*) AS BIGINT) AS users,
       CAST(sum(hit) AS BIGINT) AS reached, 100.0 * sum(hit) / count(*) AS pct
FROM steps GROUP BY dimension, value, step_index
