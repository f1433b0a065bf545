-- Per experiment: arm sizes and conversions, SRM p-value, Yates p-value and the decision.
WITH u AS {{experiment_units}},
c AS (
  SELECT experiment_id,
         count(*) FILTER (WHERE arm = 'control') AS nc, count(*) FILTER (WHERE arm = 'treatment') AS nt,
         coalesce(sum(converted) FILTER (WHERE arm = 'control'), 0) AS sc,
         coalesce(sum(converted) FILTER (WHERE arm = 'treatment'), 0) AS st
  FROM u GROUP BY experiment_id
),
cells AS (
  SELECT *, nc > 0 AND nt > 0 AS ok,
         power(nc - nt, 2) / (nc + nt) AS srm_chi2,
         CASE WHEN nc > 0 AND nt > 0 AND sc + st > 0 AND sc + st < nc + nt THEN
           power(greatest(abs(sc - nc * (sc + st) / (nc + nt)) - 0.5, 0), 2) / (nc * (sc + st) / (nc + nt))
           + power(greatest(abs(st - nt * (sc + st) / (nc + nt)) - 0.5, 0), 2) / (nt * (sc + st) / (nc + nt))
           + power(greatest(abs((nc - sc) - nc * (nc + nt - sc - st) / (nc + nt)) - 0.5, 0), 2) / (nc * (nc + nt - sc - st) / (nc + nt))
           + power(greatest(abs((nt - st) - nt * (nc + nt - sc - st) / (nc + nt)) - 0.5, 0), 2) / (nt * (nc + nt - sc - st) / (nc + nt))
         END AS chi2
  FROM c
),
chi2_inputs AS (SELECT chi2 AS x, 1 AS k FROM cells UNION ALL SELECT srm_chi2, 1 FROM cells),
chi2_tail AS {{_chi2_tail}},
r AS (
  SELECT cells.*, CASE WHEN ok THEN sc / nc END AS pc, CASE WHEN ok THEN st / nt END AS pt,
         CASE WHEN ok THEN s.p END AS srm_p, CASE WHEN ok THEN y.p END AS p_value
  FROM cells LEFT JOIN chi2_tail s ON s.x = cells.srm_chi2 AND s.k = 1
  LEFT JOIN chi2_tail y ON y.x = cells.chi2 AND y.k = 1
)
SELECT r.experiment_id, CAST(nc AS BIGINT) AS n_control, CAST(nt AS BIGINT) AS n_treatment,
       CAST(sc AS BIGINT) AS conv_control, CAST(st AS BIGINT) AS conv_treatment,
       pc AS rate_control, pt AS rate_treatment, pt - pc AS lift, srm_p, p_value,
       CASE WHEN p_value < e.alpha AND pt - pc >= e.mde AND srm_p >= 0.01 THEN 'ship'
            WHEN p_value < e.alpha AND pt - pc < e.mde THEN 'iterate' ELSE 'do_not_ship' END AS decision
FROM r JOIN experiments e USING (experiment_id)
