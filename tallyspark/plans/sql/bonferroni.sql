-- Bonferroni rejections within each experiment's segment tests.
WITH t AS (SELECT experiment_id, segment, p_value FROM {{segment_lift}} WHERE p_value IS NOT NULL),
r AS (SELECT *, count(*) OVER (PARTITION BY experiment_id) AS m FROM t)
SELECT experiment_id, segment, p_value, least(1.0, p_value * m) AS adjusted, p_value * m <= 0.05 AS reject
FROM r
