-- Users per arm and days to run for a 5-point lift in identity-check completion, per
-- channel and overall, from the measured baseline and daily installs.
WITH flags AS {{funnel_user_flags}},
g AS (
  SELECT channel, avg(f3) AS p, count(*) AS users, count(DISTINCT CAST(t0 AS DATE)) AS days FROM flags GROUP BY channel
  UNION ALL
  SELECT 'all', avg(f3), count(*), count(DISTINCT CAST(t0 AS DATE)) FROM flags
),
n AS (
  SELECT *, users / days AS daily,
         CASE WHEN p + 0.05 > 0 AND p + 0.05 < 1 THEN CAST(ceil(power(
           1.9599639845400536 * sqrt(2 * (p + 0.025) * (1 - (p + 0.025)))
           + 0.8416212335729144 * sqrt(p * (1 - p) + (p + 0.05) * (1 - p - 0.05)), 2) / (0.05 * 0.05)) AS BIGINT) END AS n_per_arm
  FROM g
)
SELECT channel, p AS baseline, daily AS daily_users, n_per_arm, CAST(ceil(2 * n_per_arm / daily) AS BIGINT) AS days
FROM n
