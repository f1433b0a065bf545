-- Onboarding step times per user: earliest install, then each next step strictly later
-- and within seven days of the install; one copy per event_id (earliest receipt).
WITH events AS (
  SELECT event_id, user_id, event_ts, received_ts, regexp_replace(lower(regexp_replace(event_name, '^\s+|\s+$', '', 'g')), '\s+', '_', 'g') AS name
  FROM app_events WHERE user_id IS NOT NULL
),
first_copy AS (
  SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1
),
s0 AS (SELECT user_id, min(event_ts) AS t0 FROM first_copy WHERE name = 'app_install' GROUP BY user_id),
s1 AS (
  SELECT s0.*, (SELECT min(e.event_ts) FROM first_copy e
                 WHERE e.user_id = s0.user_id AND e.name = 'registration'
                   AND e.event_ts > s0.t0 AND e.event_ts <= s0.t0 + INTERVAL 7 DAY) AS t1
  FROM s0
),
s2 AS (
  SELECT s1.*, (SELECT min(e.event_ts) FROM first_copy e
                 WHERE e.user_id = s1.user_id AND e.name = 'kyc_start'
                   AND e.event_ts > s1.t1 AND e.event_ts <= s1.t0 + INTERVAL 7 DAY) AS t2
  FROM s1
),
s3 AS (
  SELECT s2.*, (SELECT min(e.event_ts) FROM first_copy e
                 WHERE e.user_id = s2.user_id AND e.name = 'kyc_complete'
                   AND e.event_ts > s2.t2 AND e.event_ts <= s2.t0 + INTERVAL 7 DAY) AS t3
  FROM s2
),
s4 AS (
  SELECT s3.*, (SELECT min(e.event_ts) FROM first_copy e
                 WHERE e.user_id = s3.user_id AND e.name = 'card_ordered'
                   AND e.event_ts > s3.t3 AND e.event_ts <= s3.t0 + INTERVAL 7 DAY) AS t4
  FROM s3
),
s5 AS (
  SELECT s4.*, (SELECT min(e.event_ts) FROM first_copy e
                 WHERE e.user_id = s4.user_id AND e.name = 'first_tx'
                   AND e.event_ts > s4.t4 AND e.event_ts <= s4.t0 + INTERVAL 7 DAY) AS t5
  FROM s4
),
users AS (SELECT user_id, regexp_replace(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), '\s+', '_', 'g') AS channel, regexp_replace(lower(regexp_replace(device, '^\s+|\s+$', '', 'g')), '\s+', '_', 'g') AS device, regexp_replace(lower(regexp_replace(age_group, '^\s+|\s+$', '', 'g')), '\s+', '_', 'g') AS age_group FROM app_users)
SELECT s5.user_id, (t0 IS NOT NULL)::INTEGER AS f0, (t1 IS NOT NULL)::INTEGER AS f1, (t2 IS NOT NULL)::INTEGER AS f2, (t3 IS NOT NULL)::INTEGER AS f3, (t4 IS NOT NULL)::INTEGER AS f4, (t5 IS NOT NULL)::INTEGER AS f5,
       t0, t5, users.channel, users.device, users.age_group
FROM s5 JOIN users USING (user_id)
