-- Value of one month's new users under each side's lifetime values, at the measured plan mix.
WITH l AS {{lifetime_value}},
dim AS {{user_dimension_upsert}},
share AS (SELECT current_plan AS plan, count(*) / (SELECT count(*) FROM dim) AS share FROM dim GROUP BY current_plan),
sides AS (SELECT * FROM (VALUES ('pre'), ('post')) AS t(side)),
v AS (
  SELECT s.side, coalesce(sum(share.share * l.ltv), 0) AS mix_value
  FROM sides s CROSS JOIN share LEFT JOIN l ON l.plan = share.plan AND l.side = s.side
  GROUP BY s.side
),
n AS (SELECT count(*) / 12.0 AS new_users FROM app_users WHERE year(signup_ts) = 2024),
val AS (SELECT side, new_users, new_users * mix_value AS value FROM v CROSS JOIN n)
SELECT side, new_users, value,
       (SELECT value FROM val WHERE side = 'post') - (SELECT value FROM val WHERE side = 'pre') AS increment,
       12 * ((SELECT value FROM val WHERE side = 'post') - (SELECT value FROM val WHERE side = 'pre')) AS annual_increment
FROM val
