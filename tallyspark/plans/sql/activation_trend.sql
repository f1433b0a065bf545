-- Weekly activation of installs (Monday weeks) and its mean over the last four weeks with rows.
WITH flags AS {{funnel_user_flags}},
w AS (
  SELECT CAST(date_trunc('week', t0) AS DATE) AS week_start, CAST(count(*) AS BIGINT) AS users,
         CAST(sum(f5) AS BIGINT) AS activated, sum(f5) / count(*) AS rate
  FROM flags GROUP BY 1
)
SELECT week_start, users, activated, rate,
       avg(rate) OVER (ORDER BY week_start RANGE BETWEEN INTERVAL 21 DAYS PRECEDING AND CURRENT ROW) AS rolling_rate
FROM w
