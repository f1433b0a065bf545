-- Cumulative unpooled z at four equally spaced looks against O'Brien-Fleming bounds.
WITH u AS {{experiment_units}},
looks AS (
  SELECT e.experiment_id, CAST(l.range AS INTEGER) AS look,
         e.start_ts + to_microseconds(CAST((epoch_us(e.end_ts) - epoch_us(e.start_ts)) * l.range / 4 AS BIGINT)) AS cut
  FROM experiments e CROSS JOIN range(1, 5) l
),
cum AS (
  SELECT l.experiment_id, l.look,
         count(u.user_id) FILTER (WHERE u.arm = 'control') AS nc, count(u.user_id) FILTER (WHERE u.arm = 'treatment') AS nt,
         coalesce(sum(u.converted) FILTER (WHERE u.arm = 'control'), 0) AS sc,
         coalesce(sum(u.converted) FILTER (WHERE u.arm = 'treatment'), 0) AS st
  FROM looks l LEFT JOIN u ON u.experiment_id = l.experiment_id AND u.exposed_ts <= l.cut
  GROUP BY l.experiment_id, l.look
),
z AS (
  SELECT *, 2.024 * sqrt(4.0 / look) AS bound,
         CASE WHEN nc > 0 AND nt > 0 AND (sc / nc) * (1 - sc / nc) / nc + (st / nt) * (1 - st / nt) / nt > 0
              THEN (st / nt - sc / nc) / sqrt((sc / nc) * (1 - sc / nc) / nc + (st / nt) * (1 - st / nt) / nt) END AS z
  FROM cum
),
chi2_inputs AS (SELECT bound * bound AS x, 1 AS k FROM z),
chi2_tail AS {{_chi2_tail}}
SELECT z.experiment_id, z.look, CAST(nc + nt AS BIGINT) AS units, z.z, z.bound, c.p AS nominal_alpha,
       1 - power(1 - c.p, z.look) AS cumulative_alpha, coalesce(abs(z.z) > z.bound, false) AS reject
FROM z JOIN chi2_tail c ON c.x = z.bound * z.bound AND c.k = 1
