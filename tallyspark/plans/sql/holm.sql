-- Holm step-down rejections within each experiment's segment tests.
WITH t AS (SELECT experiment_id, segment, p_value FROM {{segment_lift}} WHERE p_value IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY p_value, segment) AS rank,
         count(*) OVER (PARTITION BY experiment_id) AS m
  FROM t
)
SELECT experiment_id, segment, p_value, CAST(rank AS INTEGER) AS rank,
       bool_and(p_value <= 0.05 / (m - rank + 1)) OVER (
         PARTITION BY experiment_id ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS reject
FROM r
