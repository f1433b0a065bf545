-- One clean row per good event_id (earliest delivery); bad rows are those without a user,
-- with an event time over a day past receipt, or before 2024.
WITH good AS (
  SELECT * FROM app_events
  WHERE user_id IS NOT NULL AND event_ts <= received_ts + INTERVAL 1 DAY AND event_ts >= TIMESTAMP '2024-01-01'
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1
)
SELECT event_id, user_id, regexp_replace(lower(regexp_replace(event_name, '^\s+|\s+$', '', 'g')), ' +', '_', 'g') AS event_name,
       event_ts, received_ts, CAST(event_ts AS DATE) AS event_date, platform, app_version, value_eur
FROM good
