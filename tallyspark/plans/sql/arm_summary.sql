-- Units, conversions and revenue per experiment and arm.
WITH u AS {{experiment_units}}
SELECT experiment_id, arm, CAST(count(*) AS BIGINT) AS users, CAST(sum(converted) AS BIGINT) AS conversions,
       sum(converted) / count(*) AS rate, sum(revenue_30d_eur) AS revenue_sum, avg(revenue_30d_eur) AS revenue_mean
FROM u GROUP BY experiment_id, arm
