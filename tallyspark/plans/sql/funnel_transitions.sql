-- Users at the next step over users at this step, per channel (null is a channel).
WITH flags AS {{funnel_user_flags}},
pairs AS (
  SELECT channel, 0 AS from_step_index, f0 AS a, f1 AS b FROM flags
  UNION ALL SELECT channel, 1, f1, f2 FROM flags
  UNION ALL SELECT channel, 2, f2, f3 FROM flags
  UNION ALL SELECT channel, 3, f3, f4 FROM flags
  UNION ALL SELECT channel, 4, f4, f5 FROM flags
)
SELECT channel, CAST(from_step_index AS INTEGER) AS from_step_index, CAST(sum(a) AS BIGINT) AS from_users,
       CAST(sum(b) AS BIGINT) AS to_users, CASE WHEN sum(a) = 0 THEN 0.0 ELSE sum(b) / sum(a) END AS rate
FROM pairs GROUP BY channel, from_step_index
