-- Units, conversions and rate per experiment, exposure day and arm.
WITH u AS {{experiment_units}}
SELECT experiment_id, CAST(exposed_ts AS DATE) AS day, arm, CAST(count(*) AS BIGINT) AS users,
       CAST(sum(converted) AS BIGINT) AS conversions, sum(converted) / count(*) AS rate
FROM u GROUP BY experiment_id, CAST(exposed_ts AS DATE), arm
