-- Primary-metric test per experiment: rates, lifts, unpooled z, Yates 2x2 chi-square p-value.
WITH u AS {{experiment_units}},
c AS (
  SELECT experiment_id,
         count(*) FILTER (WHERE arm = 'control') AS nc, count(*) FILTER (WHERE arm = 'treatment') AS nt,
         coalesce(sum(converted) FILTER (WHERE arm = 'control'), 0) AS sc,
         coalesce(sum(converted) FILTER (WHERE arm = 'treatment'), 0) AS st
  FROM u GROUP BY experiment_id
),
cells AS (
  SELECT *, nc + nt AS n, sc + st AS s,
         CASE WHEN nc > 0 AND nt > 0 AND sc + st > 0 AND sc + st < nc + nt THEN
           power(greatest(abs(sc - nc * (sc + st) / (nc + nt)) - 0.5, 0), 2) / (nc * (sc + st) / (nc + nt))
           + power(greatest(abs(st - nt * (sc + st) / (nc + nt)) - 0.5, 0), 2) / (nt * (sc + st) / (nc + nt))
           + power(greatest(abs((nc - sc) - nc * (nc + nt - sc - st) / (nc + nt)) - 0.5, 0), 2) / (nc * (nc + nt - sc - st) / (nc + nt))
           + power(greatest(abs((nt - st) - nt * (nc + nt - sc - st) / (nc + nt)) - 0.5, 0), 2) / (nt * (nc + nt - sc - st) / (nc + nt))
         END AS chi2
  FROM c
),
chi2_inputs AS (SELECT chi2 AS x, 1 AS k FROM cells),
chi2_tail AS {{_chi2_tail}},
r AS (
  SELECT cells.*, CASE WHEN nc > 0 THEN sc / nc END AS pc, CASE WHEN nt > 0 THEN st / nt END AS pt, chi2_tail.p
  FROM cells LEFT JOIN chi2_tail ON chi2_tail.x = cells.chi2 AND chi2_tail.k = 1
)
SELECT r.experiment_id, pc AS rate_control, pt AS rate_treatment, pt - pc AS abs_lift,
       CASE WHEN pc <> 0 THEN 100.0 * (pt - pc) / pc END AS rel_lift_pct,
       CASE WHEN pc * (1 - pc) / nc + pt * (1 - pt) / nt > 0
            THEN (pt - pc) / sqrt(pc * (1 - pc) / nc + pt * (1 - pt) / nt) END AS z,
       p AS p_value, p < e.alpha AS significant
FROM r JOIN experiments e USING (experiment_id)
