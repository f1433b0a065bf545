-- Control and treatment exposures appended with their source label, repeats kept.
WITH a AS (
  SELECT exposure_id, experiment_id, user_id, exposed_ts, lower(regexp_replace(arm, '^\s+|\s+$', '', 'g')) AS arm
  FROM assignments
)
SELECT exposure_id, experiment_id, user_id, exposed_ts, 'control' AS label FROM a WHERE arm = 'control'
UNION ALL
SELECT exposure_id, experiment_id, user_id, exposed_ts, 'treatment' AS label FROM a WHERE arm = 'treatment'
