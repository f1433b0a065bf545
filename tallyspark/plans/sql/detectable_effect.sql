-- Smallest effect each experiment can detect at 80% power: 50 bisections of [0.005, 0.20],
-- keeping the upper end where the power condition (on the z scale) holds.
WITH RECURSIVE u AS {{experiment_units}},
c AS (SELECT experiment_id, avg(converted) AS p, CAST(count(*) AS DOUBLE) AS n FROM u WHERE arm = 'control' GROUP BY experiment_id),
bis AS (
  SELECT experiment_id, p, n, 0.005::DOUBLE AS lo, 0.20::DOUBLE AS hi, 0 AS i FROM c
  UNION ALL
  SELECT experiment_id, p, n, CASE WHEN ok THEN lo ELSE mid END, CASE WHEN ok THEN mid ELSE hi END, i + 1
  FROM (
    SELECT *, (lo + hi) / 2 AS mid,
           p + (lo + hi) / 2 > 0 AND p + (lo + hi) / 2 < 1
           AND (lo + hi) / 2 / sqrt(2 * (p + (lo + hi) / 4) * (1 - (p + (lo + hi) / 4)) / n) - 1.9599639845400536
               >= 0.8416212335729144 AS ok
    FROM bis WHERE i < 50
  )
)
SELECT experiment_id, hi AS min_detectable FROM bis WHERE i = 50
