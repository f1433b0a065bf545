-- Primary-metric lift per segment value (age group, device, channel) with a Yates p-value.
WITH u AS {{experiment_units}},
users AS (
  SELECT user_id,
         regexp_replace(lower(regexp_replace(age_group, '^\s+|\s+$', '', 'g')), '\s+', '_', 'g') AS age_group,
         regexp_replace(lower(regexp_replace(device, '^\s+|\s+$', '', 'g')), '\s+', '_', 'g') AS device,
         regexp_replace(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), '\s+', '_', 'g') AS channel
  FROM app_users
),
j AS (SELECT u.experiment_id, u.arm, u.converted, users.* FROM u JOIN users USING (user_id)),
long AS (
  SELECT experiment_id, arm, converted, 'age_group=' || age_group AS segment FROM j WHERE age_group IS NOT NULL
  UNION ALL SELECT experiment_id, arm, converted, 'device=' || device FROM j WHERE device IS NOT NULL
  UNION ALL SELECT experiment_id, arm, converted, 'channel=' || channel FROM j WHERE channel IS NOT NULL
),
c AS (
  SELECT experiment_id, segment,
         count(*) FILTER (WHERE arm = 'control') AS nc, count(*) FILTER (WHERE arm = 'treatment') AS nt,
         coalesce(sum(converted) FILTER (WHERE arm = 'control'), 0) AS sc,
         coalesce(sum(converted) FILTER (WHERE arm = 'treatment'), 0) AS st
  FROM long GROUP BY experiment_id, segment
  HAVING count(*) FILTER (WHERE arm = 'control') > 0 AND count(*) FILTER (WHERE arm = 'treatment') > 0
),
cells AS (
  SELECT *,
         CASE WHEN sc + st > 0 AND sc + st < nc + nt THEN
           power(greatest(abs(sc - nc * (sc + st) / (nc + nt)) - 0.5, 0), 2) / (nc * (sc + st) / (nc + nt))
           + power(greatest(abs(st - nt * (sc + st) / (nc + nt)) - 0.5, 0), 2) / (nt * (sc + st) / (nc + nt))
           + power(greatest(abs((nc - sc) - nc * (nc + nt - sc - st) / (nc + nt)) - 0.5, 0), 2) / (nc * (nc + nt - sc - st) / (nc + nt))
           + power(greatest(abs((nt - st) - nt * (nc + nt - sc - st) / (nc + nt)) - 0.5, 0), 2) / (nt * (nc + nt - sc - st) / (nc + nt))
         END AS chi2
  FROM c
),
chi2_inputs AS (SELECT chi2 AS x, 1 AS k FROM cells),
chi2_tail AS {{_chi2_tail}}
SELECT experiment_id, segment, CAST(nc AS BIGINT) AS n_control, CAST(nt AS BIGINT) AS n_treatment,
       sc / nc AS control, st / nt AS treatment, 100.0 * (st / nt - sc / nc) AS lift_points,
       chi2_tail.p AS p_value, chi2_tail.p < 0.05 AS significant
FROM cells LEFT JOIN chi2_tail ON chi2_tail.x = cells.chi2 AND chi2_tail.k = 1
