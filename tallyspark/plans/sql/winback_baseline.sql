-- Dormant users at the start of each month, and who returned within 30 days.
WITH activity AS (
    SELECT user_id, event_ts FROM app_events WHERE user_id IS NOT NULL AND event_ts >= '2024-01-01' AND event_ts < '2025-01-01'
), dates AS (
    SELECT make_date(2024, m::INT, 1) AS as_of FROM range(4, 13) t(m)
), users AS (
    SELECT d.as_of, a.user_id,
           bool_or(a.event_ts < d.as_of) AND NOT bool_or(a.event_ts >= d.as_of - INTERVAL 90 DAY AND a.event_ts < d.as_of) AS dormant,
           bool_or(a.event_ts >= d.as_of AND a.event_ts < d.as_of + INTERVAL 30 DAY) AS back
    FROM dates d, activity a GROUP BY ALL
)
SELECT as_of, count_if(dormant)::BIGINT AS dormant_users, count_if(dormant AND back)::BIGINT AS reactivated,
       count_if(dormant AND back) / nullif(count_if(dormant), 0) AS rate
FROM dates LEFT JOIN users USING (as_of) GROUP BY as_of
