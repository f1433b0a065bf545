-- Channels that convert worse than all users of their week at an onboarding step.
WITH f AS (SELECT *, date_trunc('week', t0)::DATE AS week FROM {{funnel_user_flags}}),
s AS (
  SELECT week, channel, range::INT AS step_index, [f0, f1, f2, f3, f4, f5][range] AS before, [f0, f1, f2, f3, f4, f5][range + 1] AS hit FROM f, range(1, 6)
),
g AS (SELECT week, channel, step_index, sum(before)::BIGINT AS n, sum(hit)::BIGINT AS k FROM s GROUP BY ALL),
o AS (SELECT week, step_index, sum(k) / sum(n) AS overall_rate FROM g GROUP BY ALL),
r AS (
  SELECT g.*, k / n AS rate, overall_rate, least(1.0, (k / n + 1.96 * 1.96 / (2 * n) + 1.96 * sqrt(k / n * (1 - k / n) / n + 1.96 * 1.96 / (4.0 * n * n))) / (1 + 1.96 * 1.96 / n)) AS high
  FROM g JOIN o USING (week, step_index) WHERE n > 0
)
SELECT week, channel, step_index, ['registration', 'kyc_start', 'kyc_complete', 'card_ordered', 'first_tx'][step_index] AS step, n AS at_risk, k AS converted,
       rate, overall_rate, high AS ci_high, rate < overall_rate AND high < overall_rate AS alert
FROM r
