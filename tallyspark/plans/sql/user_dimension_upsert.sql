-- One row per user: cleaned channel and device, upper-case country, the plan of the
-- latest plan change (ties to the larger change_id; free without changes), and the
-- number of distinct real changes (from_plan different from to_plan, null counts).
WITH changes AS (SELECT DISTINCT * FROM plan_changes),
latest AS (
  SELECT user_id, to_plan, changed_ts FROM changes
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_ts DESC, change_id DESC) = 1
),
counted AS (
  SELECT user_id, count(DISTINCT change_id) AS n FROM changes
  WHERE from_plan IS NULL OR from_plan <> to_plan GROUP BY user_id
)
SELECT u.user_id, u.signup_ts,
       regexp_replace(lower(regexp_replace(u.channel, '^\s+|\s+$', '', 'g')), '\s+', '_', 'g') AS channel,
       regexp_replace(lower(regexp_replace(u.device, '^\s+|\s+$', '', 'g')), '\s+', '_', 'g') AS device,
       u.age_group, upper(u.country) AS country,
       coalesce(l.to_plan, 'free') AS current_plan, l.changed_ts AS plan_since,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_plan_changes
FROM app_users u LEFT JOIN latest l USING (user_id) LEFT JOIN counted c USING (user_id)
