-- 30-day revenue summed into 101 hash buckets of user id, every bucket listed.
WITH u AS {{experiment_units}},
b AS (
  SELECT experiment_id, arm, CAST((CAST(user_id AS HUGEINT) * 2654435761) % 101 AS INTEGER) AS bucket,
         revenue_30d_eur
  FROM u
),
groups AS (SELECT DISTINCT experiment_id, arm FROM u),
grid AS (SELECT experiment_id, arm, CAST(range AS INTEGER) AS bucket FROM groups CROSS JOIN range(101))
SELECT g.experiment_id, g.arm, g.bucket, CAST(count(b.bucket) AS BIGINT) AS units,
       coalesce(sum(CAST(b.revenue_30d_eur AS DECIMAL(38, 10))), 0)::DOUBLE AS value
FROM grid g LEFT JOIN b USING (experiment_id, arm, bucket)
GROUP BY g.experiment_id, g.arm, g.bucket
