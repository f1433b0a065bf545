-- Weekly hazard of taking a paid plan after signup, per channel.
WITH dim AS {{user_dimension_upsert}},
u AS (
  SELECT d.user_id, d.channel, d.signup_ts, min(p.changed_ts) AS paid
  FROM dim d LEFT JOIN plan_changes p ON p.user_id = d.user_id AND p.to_plan IN ('plus', 'premium') AND p.changed_ts >= d.signup_ts GROUP BY ALL
),
w AS (
  SELECT channel, range::INT AS week, count(*) AS at_risk, count(*) FILTER (WHERE paid < signup_ts + to_days((7 * range + 7)::INT)) AS upgraded
  FROM u, range(60) WHERE signup_ts + to_days((7 * range + 7)::INT) <= TIMESTAMP '2025-01-01' AND (paid IS NULL OR paid >= signup_ts + to_days((7 * range)::INT))
  GROUP BY ALL
)
SELECT *, upgraded / at_risk AS hazard, 1 - product(1 - upgraded / at_risk) OVER (PARTITION BY channel ORDER BY week) AS upgraded_share FROM w
