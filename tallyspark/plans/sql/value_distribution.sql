-- Count and share of each non-null raw value of the user dimensions.
WITH long AS (
  SELECT 'channel' AS column_name, channel AS value FROM app_users
  UNION ALL SELECT 'device', device FROM app_users
  UNION ALL SELECT 'age_group', age_group FROM app_users
)
SELECT column_name, value, count(*)::BIGINT AS n, count(*)::DOUBLE / (SELECT count(*) FROM app_users) AS share
FROM long WHERE value IS NOT NULL GROUP BY column_name, value
