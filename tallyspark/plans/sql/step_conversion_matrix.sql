-- Conversion into each step among users who reached the previous one, per channel.
WITH flags AS {{funnel_user_flags}},
pairs AS (
  SELECT channel, 1 AS step_index, f0 AS prev, f1 AS cur FROM flags
  UNION ALL SELECT channel, 2, f1, f2 FROM flags
  UNION ALL SELECT channel, 3, f2, f3 FROM flags
  UNION ALL SELECT channel, 4, f3, f4 FROM flags
  UNION ALL SELECT channel, 5, f4, f5 FROM flags
)
SELECT channel, CAST(step_index AS INTEGER) AS step_index, CAST(sum(prev) AS BIGINT) AS at_risk,
       CAST(sum(CASE WHEN prev = 1 THEN cur ELSE 0 END) AS BIGINT) AS converted,
       CASE WHEN sum(prev) = 0 THEN 0.0 ELSE sum(CASE WHEN prev = 1 THEN cur ELSE 0 END) / sum(prev) END AS rate
FROM pairs GROUP BY channel, step_index
