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
counts AS (SELECT count(t0) AS c0, count(t1) AS c1, count(t2) AS c2, count(t3) AS c3, count(t4) AS c4, count(t5) AS c5 FROM s5)
SELECT step_index::INTEGER AS step_index, step, users::BIGINT AS users, overall_pct::DOUBLE AS overall_pct,
       step_pct::DOUBLE AS step_pct, drop_off::BIGINT AS drop_off, ci_low::DOUBLE AS ci_low, ci_high::DOUBLE AS ci_high
FROM (
SELECT 0 AS step_index, 'app_install' AS step, c0 AS users, CASE WHEN c0 > 0 THEN 100.0 END AS overall_pct, CASE WHEN c0 > 0 THEN 100.0 END AS step_pct, 0 AS drop_off, 1.0 AS ci_low, 1.0 AS ci_high FROM counts
UNION ALL
SELECT 1, 'registration', c1, CASE WHEN c0 > 0 THEN 100.0 * c1 / c0 END, CASE WHEN c0 > 0 THEN 100.0 * c1 / c0 END, c0 - c1, CASE WHEN c0 > 0 THEN (((c1::DOUBLE / c0) + (1.96 * 1.96) / (2.0 * c0)) - (1.96 * sqrt((c1::DOUBLE / c0) * (1 - (c1::DOUBLE / c0)) / c0 + (1.96 * 1.96) / (4.0 * c0 * c0)))) / (1 + (1.96 * 1.96) / c0) ELSE 0.0 END, CASE WHEN c0 > 0 THEN (((c1::DOUBLE / c0) + (1.96 * 1.96) / (2.0 * c0)) + (1.96 * sqrt((c1::DOUBLE / c0) * (1 - (c1::DOUBLE / c0)) / c0 + (1.96 * 1.96) / (4.0 * c0 * c0)))) / (1 + (1.96 * 1.96) / c0) ELSE 0.0 END FROM counts
UNION ALL
SELECT 2, 'kyc_start', c2, CASE WHEN c0 > 0 THEN 100.0 * c2 / c0 END, CASE WHEN c1 > 0 THEN 100.0 * c2 / c1 END, c1 - c2, CASE WHEN c1 > 0 THEN (((c2::DOUBLE / c1) + (1.96 * 1.96) / (2.0 * c1)) - (1.96 * sqrt((c2::DOUBLE / c1) * (1 - (c2::DOUBLE / c1)) / c1 + (1.96 * 1.96) / (4.0 * c1 * c1)))) / (1 + (1.96 * 1.96) / c1) ELSE 0.0 END, CASE WHEN c1 > 0 THEN (((c2::DOUBLE / c1) + (1.96 * 1.96) / (2.0 * c1)) + (1.96 * sqrt((c2::DOUBLE / c1) * (1 - (c2::DOUBLE / c1)) / c1 + (1.96 * 1.96) / (4.0 * c1 * c1)))) / (1 + (1.96 * 1.96) / c1) ELSE 0.0 END FROM counts
UNION ALL
SELECT 3, 'kyc_complete', c3, CASE WHEN c0 > 0 THEN 100.0 * c3 / c0 END, CASE WHEN c2 > 0 THEN 100.0 * c3 / c2 END, c2 - c3, CASE WHEN c2 > 0 THEN (((c3::DOUBLE / c2) + (1.96 * 1.96) / (2.0 * c2)) - (1.96 * sqrt((c3::DOUBLE / c2) * (1 - (c3::DOUBLE / c2)) / c2 + (1.96 * 1.96) / (4.0 * c2 * c2)))) / (1 + (1.96 * 1.96) / c2) ELSE 0.0 END, CASE WHEN c2 > 0 THEN (((c3::DOUBLE / c2) + (1.96 * 1.96) / (2.0 * c2)) + (1.96 * sqrt((c3::DOUBLE / c2) * (1 - (c3::DOUBLE / c2)) / c2 + (1.96 * 1.96) / (4.0 * c2 * c2)))) / (1 + (1.96 * 1.96) / c2) ELSE 0.0 END FROM counts
UNION ALL
SELECT 4, 'card_ordered', c4, CASE WHEN c0 > 0 THEN 100.0 * c4 / c0 END, CASE WHEN c3 > 0 THEN 100.0 * c4 / c3 END, c3 - c4, CASE WHEN c3 > 0 THEN (((c4::DOUBLE / c3) + (1.96 * 1.96) / (2.0 * c3)) - (1.96 * sqrt((c4::DOUBLE / c3) * (1 - (c4::DOUBLE / c3)) / c3 + (1.96 * 1.96) / (4.0 * c3 * c3)))) / (1 + (1.96 * 1.96) / c3) ELSE 0.0 END, CASE WHEN c3 > 0 THEN (((c4::DOUBLE / c3) + (1.96 * 1.96) / (2.0 * c3)) + (1.96 * sqrt((c4::DOUBLE / c3) * (1 - (c4::DOUBLE / c3)) / c3 + (1.96 * 1.96) / (4.0 * c3 * c3)))) / (1 + (1.96 * 1.96) / c3) ELSE 0.0 END FROM counts
UNION ALL
SELECT 5, 'first_tx', c5, CASE WHEN c0 > 0 THEN 100.0 * c5 / c0 END, CASE WHEN c4 > 0 THEN 100.0 * c5 / c4 END, c4 - c5, CASE WHEN c4 > 0 THEN (((c5::DOUBLE / c4) + (1.96 * 1.96) / (2.0 * c4)) - (1.96 * sqrt((c5::DOUBLE / c4) * (1 - (c5::DOUBLE / c4)) / c4 + (1.96 * 1.96) / (4.0 * c4 * c4)))) / (1 + (1.96 * 1.96) / c4) ELSE 0.0 END, CASE WHEN c4 > 0 THEN (((c5::DOUBLE / c4) + (1.96 * 1.96) / (2.0 * c4)) + (1.96 * sqrt((c5::DOUBLE / c4) * (1 - (c5::DOUBLE / c4)) / c4 + (1.96 * 1.96) / (4.0 * c4 * c4)))) / (1 + (1.96 * 1.96) / c4) ELSE 0.0 END FROM counts
)
