-- Users lost at the biggest drop per 10,000 entering users, valued at a lifetime value of 85.
WITH f AS {{onboarding_funnel_report}},
d AS {{biggest_drops}}
SELECT d.drop_step, d.drop_users / f.users * 10000 AS lost_per_10k, d.drop_users / f.users * 10000 * 85.0 AS revenue_eur
FROM d JOIN f ON f.step_index = 0
