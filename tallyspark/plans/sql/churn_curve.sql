-- One minus the unweighted mean retention per period and side, and the change.
WITH v AS {{cohort_values}},
p AS (
  SELECT period, 1 - avg(CASE WHEN side = 'pre' THEN retention END) AS churn_pre,
         1 - avg(CASE WHEN side = 'post' THEN retention END) AS churn_post
  FROM v GROUP BY period
),
grid AS (SELECT CAST(range AS INTEGER) AS period FROM range(12))
SELECT grid.period, churn_pre, churn_post, churn_post - churn_pre AS delta
FROM grid LEFT JOIN p USING (period)
