-- Distinct users with activity in the 1, 7 and 30 days that end with each day of 2024.
WITH a AS (
  SELECT DISTINCT user_id, event_ts::DATE AS d FROM app_events
  WHERE user_id IS NOT NULL AND event_ts >= '2024-01-01' AND event_ts < '2025-01-01'
),
days AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS day)
SELECT day, count(DISTINCT CASE WHEN d = day THEN user_id END) AS dau, count(DISTINCT CASE WHEN d > day - 7 THEN user_id END) AS wau,
       count(DISTINCT user_id) AS mau, count(DISTINCT CASE WHEN d = day THEN user_id END) / nullif(count(DISTINCT user_id), 0) AS stickiness
FROM days LEFT JOIN a ON d <= day AND d > day - 30 GROUP BY day
