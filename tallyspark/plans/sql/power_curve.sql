-- Power at 50 MDEs from 0.01 to 0.15 and at the experiment's own MDE, from the observed
-- control rate and size; Phi comes from the chi-square tail with one degree of freedom.
WITH u AS {{experiment_units}},
c AS (
  SELECT experiment_id, avg(converted) AS p, count(*) AS n FROM u WHERE arm = 'control' GROUP BY experiment_id
),
grid AS (
  SELECT c.experiment_id, c.p, c.n, 0.01::DOUBLE + r.range * ((0.15::DOUBLE - 0.01::DOUBLE) / 49) AS mde
  FROM c JOIN experiments e USING (experiment_id) CROSS JOIN range(50) r
  WHERE e.mde IS NULL OR abs(0.01 + r.range * (0.14 / 49) - e.mde) > 1e-9
  UNION ALL
  SELECT c.experiment_id, c.p, c.n, e.mde FROM c JOIN experiments e USING (experiment_id)
),
x AS (
  SELECT *, mde / sqrt(2 * (p + mde / 2) * (1 - (p + mde / 2)) / n) - 1.9599639845400536 AS arg,
         p + mde > 0 AND p + mde < 1 AS inside
  FROM grid
),
chi2_inputs AS (SELECT arg * arg AS x, 1 AS k FROM x WHERE inside),
chi2_tail AS {{_chi2_tail}},
pw AS (
  SELECT x.experiment_id, x.mde,
         CASE WHEN NOT x.inside THEN 0.0 WHEN x.arg >= 0 THEN 1 - c.p / 2 ELSE c.p / 2 END AS power
  FROM x LEFT JOIN chi2_tail c ON c.x = x.arg * x.arg AND c.k = 1
)
SELECT experiment_id, mde, power, power >= 0.8 AS adequate FROM pw
