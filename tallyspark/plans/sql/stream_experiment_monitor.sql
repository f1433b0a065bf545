-- Batch form of the weekly experiment monitor: units and conversions per arm by Monday
-- week of exposure, and the week's unpooled z.
WITH u AS {{experiment_units}},
w AS (
  SELECT experiment_id, CAST(date_trunc('week', exposed_ts) AS DATE) AS week_start,
         count(*) FILTER (WHERE arm = 'control') AS nc, coalesce(sum(converted) FILTER (WHERE arm = 'control'), 0) AS sc,
         count(*) FILTER (WHERE arm = 'treatment') AS nt, coalesce(sum(converted) FILTER (WHERE arm = 'treatment'), 0) AS st
  FROM u GROUP BY ALL
)
SELECT experiment_id, week_start, CAST(nc AS BIGINT) AS n_control, CAST(sc AS BIGINT) AS conv_control,
       CAST(nt AS BIGINT) AS n_treatment, CAST(st AS BIGINT) AS conv_treatment,
       CASE WHEN nc > 0 AND nt > 0 AND (sc / nc) * (1 - sc / nc) / nc + (st / nt) * (1 - st / nt) / nt > 0
            THEN (st / nt - sc / nc) / sqrt((sc / nc) * (1 - sc / nc) / nc + (st / nt) * (1 - st / nt) / nt) END AS z
FROM w
