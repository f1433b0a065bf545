-- Value of each experiment's lift at the free plan's post-cutoff lifetime value.
WITH t AS {{conversion_test}},
l AS (SELECT ltv FROM {{lifetime_value}} WHERE plan = 'free' AND side = 'post'),
n AS (SELECT count(*) / 12.0 AS monthly_users FROM app_users WHERE year(signup_ts) = 2024)
SELECT t.experiment_id, t.abs_lift, l.ltv, n.monthly_users * t.abs_lift * l.ltv AS monthly_value,
       12 * n.monthly_users * t.abs_lift * l.ltv AS annual_value
FROM t CROSS JOIN n LEFT JOIN l ON TRUE
