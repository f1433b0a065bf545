-- Percentage of each arm's units in every category of device, channel and age group.
WITH u AS {{experiment_units}},
users AS (
  SELECT user_id,
         regexp_replace(lower(regexp_replace(device, '^\s+|\s+$', '', 'g')), '\s+', '_', 'g') AS device,
         regexp_replace(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), '\s+', '_', 'g') AS channel,
         regexp_replace(lower(regexp_replace(age_group, '^\s+|\s+$', '', 'g')), '\s+', '_', 'g') AS age_group
  FROM app_users
),
j AS (SELECT u.experiment_id, u.arm, users.* FROM u LEFT JOIN users USING (user_id)),
long AS (
  SELECT experiment_id, arm, 'device' AS dimension, device AS value FROM j
  UNION ALL SELECT experiment_id, arm, 'channel', channel FROM j
  UNION ALL SELECT experiment_id, arm, 'age_group', age_group FROM j
),
arm_sizes AS (
  SELECT experiment_id, count(*) FILTER (WHERE arm = 'control') AS n_c, count(*) FILTER (WHERE arm = 'treatment') AS n_t
  FROM u GROUP BY experiment_id
),
cells AS (
  SELECT experiment_id, dimension, value,
         count(*) FILTER (WHERE arm = 'control') AS c, count(*) FILTER (WHERE arm = 'treatment') AS t
  FROM long GROUP BY experiment_id, dimension, value
)
SELECT experiment_id, dimension, value,
       CASE WHEN n_c > 0 THEN 100.0 * c / n_c END AS pct_control,
       CASE WHEN n_t > 0 THEN 100.0 * t / n_t END AS pct_treatment
FROM cells JOIN arm_sizes USING (experiment_id)
