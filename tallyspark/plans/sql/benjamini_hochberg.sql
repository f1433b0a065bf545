-- Benjamini-Hochberg rejections within each experiment's segment tests.
WITH t AS (SELECT experiment_id, segment, p_value FROM {{segment_lift}} WHERE p_value IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY p_value, segment) AS rank,
         count(*) OVER (PARTITION BY experiment_id) AS m
  FROM t
),
top AS (SELECT experiment_id, max(rank) FILTER (WHERE p_value <= 0.05 * rank / m) AS big_r FROM r GROUP BY experiment_id)
SELECT experiment_id, segment, p_value, CAST(rank AS INTEGER) AS rank, coalesce(rank <= big_r, false) AS reject
FROM r JOIN top USING (experiment_id)
