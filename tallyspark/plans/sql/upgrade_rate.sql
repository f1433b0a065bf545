-- Share of users signed up by 2024-10-02 who move to a paid plan within 90 days of signup.
WITH eligible AS (SELECT user_id, signup_ts FROM app_users WHERE signup_ts::DATE <= DATE '2024-10-02'),
up AS (
  SELECT DISTINCT e.user_id FROM eligible e JOIN plan_changes c ON c.user_id = e.user_id
  WHERE c.to_plan IN ('plus', 'premium') AND c.changed_ts >= e.signup_ts AND c.changed_ts <= e.signup_ts + INTERVAL 90 DAY
)
SELECT date_trunc('month', e.signup_ts)::DATE AS signup_month, count(*)::BIGINT AS eligible,
       count(up.user_id)::BIGINT AS upgraded, count(up.user_id)::DOUBLE / count(*) AS rate
FROM eligible e LEFT JOIN up USING (user_id) GROUP BY 1
