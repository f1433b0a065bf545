-- Benjamini-Hochberg adjusted p-values within each experiment's segment tests.
WITH t AS (SELECT experiment_id, segment, p_value FROM {{segment_lift}} WHERE p_value IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY p_value, segment) AS rank,
         count(*) OVER (PARTITION BY experiment_id) AS m
  FROM t
)
SELECT experiment_id, segment, p_value,
       least(1.0, greatest(0.0, min(p_value * m / rank) OVER (
         PARTITION BY experiment_id ORDER BY rank ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))) AS q_value
FROM r
