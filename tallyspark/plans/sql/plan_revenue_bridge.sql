-- Monthly bridge of plan revenue, from every user's fee at each month's first midnight.
WITH m AS (SELECT make_date(2024, range::INT, 1) AS month, make_date(2024, range::INT, 1) + INTERVAL 1 MONTH AS next FROM range(1, 13)),
c AS (SELECT DISTINCT p.user_id, p.changed_ts, p.change_id, coalesce(f.monthly_fee_eur, 0) AS fee FROM plan_changes p LEFT JOIN plan_catalog f ON f.plan = p.to_plan),
u AS (
  SELECT month, user_id, coalesce(max_by(fee, (changed_ts, change_id)) FILTER (WHERE changed_ts < month), 0) AS was,
         max_by(fee, (changed_ts, change_id)) AS now, coalesce(max(fee) FILTER (WHERE changed_ts < month), 0) > 0 AS paid_before
  FROM m JOIN c ON changed_ts < next GROUP BY ALL
)
SELECT month, coalesce(sum(was), 0) AS opening_eur, coalesce(sum(now) FILTER (WHERE was = 0 AND NOT paid_before), 0) AS new_eur,
       coalesce(sum(now) FILTER (WHERE was = 0 AND paid_before), 0) AS returned_eur, coalesce(sum(now - was) FILTER (WHERE was > 0 AND now > was), 0) AS upgraded_eur,
       coalesce(sum(was - now) FILTER (WHERE now > 0 AND now < was), 0) AS downgraded_eur, coalesce(sum(was) FILTER (WHERE now = 0), 0) AS lost_eur,
       coalesce(sum(now), 0) AS closing_eur, count(*) FILTER (WHERE now > 0) AS paying_users
FROM m LEFT JOIN u USING (month) GROUP BY month
