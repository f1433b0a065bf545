-- One unit per experiment and exposed user, by brute-force range joins on raw rows.
-- Earliest valid exposure (control first on equal times); the primary outcome 'E_Nd' is
-- an event E in (exposed, exposed + N days], 'upgrade_30d' a move to a higher plan in that
-- span; churn is no event in [exposed + 30 d, exposed + 60 d); revenue sums settled fee
-- rows (one per txn_id) in (exposed, exposed + 30 d], pre-period revenue in
-- [exposed - 30 d, exposed).
WITH arms AS (
  SELECT a.experiment_id, a.user_id, lower(regexp_replace(a.arm, '^\s+|\s+$', '', 'g')) AS arm, a.exposed_ts
  FROM assignments a JOIN experiments e USING (experiment_id)
  WHERE a.arm IS NOT NULL AND a.exposed_ts >= e.start_ts AND a.exposed_ts <= e.end_ts
),
units AS (
  SELECT experiment_id, user_id, arm, exposed_ts FROM arms
  QUALIFY row_number() OVER (PARTITION BY experiment_id, user_id ORDER BY exposed_ts, arm <> 'control') = 1
),
ev AS (
  SELECT user_id, regexp_replace(lower(regexp_replace(event_name, '^\s+|\s+$', '', 'g')), '\s+', '_', 'g') AS name, event_ts
  FROM app_events WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1
),
metric AS (
  SELECT experiment_id,
         regexp_extract(primary_metric, '^(.*)_([0-9]+)d$', 1) AS metric_name,
         CAST(regexp_extract(primary_metric, '^(.*)_([0-9]+)d$', 2) AS INTEGER) AS metric_days
  FROM experiments
),
levels AS (SELECT * FROM (VALUES ('free', 0), ('plus', 1), ('premium', 2)) AS t(plan, level)),
upgrades AS (
  SELECT pc.user_id, pc.changed_ts
  FROM plan_changes pc
  JOIN levels lt ON lt.plan = pc.to_plan
  JOIN levels lf ON lf.plan = coalesce(pc.from_plan, 'free')
  WHERE lt.level > lf.level
),
fees AS (
  SELECT DISTINCT ON (txn_id) txn_id, user_id, txn_ts, coalesce(amount_eur, 0.0) AS amount_eur
  FROM card_txns WHERE status = 'settled' AND txn_type IN ('fx_fee', 'atm_fee', 'plan_fee')
)
SELECT u.experiment_id, u.user_id, u.arm, u.exposed_ts,
       CAST(CASE
         WHEN m.metric_name = 'upgrade' THEN EXISTS (
           SELECT 1 FROM upgrades g WHERE g.user_id = u.user_id
             AND g.changed_ts > u.exposed_ts AND g.changed_ts <= u.exposed_ts + to_days(m.metric_days))
         ELSE EXISTS (
           SELECT 1 FROM ev WHERE ev.user_id = u.user_id AND ev.name = m.metric_name
             AND ev.event_ts > u.exposed_ts AND ev.event_ts <= u.exposed_ts + to_days(m.metric_days))
       END AS INTEGER) AS converted,
       CAST(NOT EXISTS (
         SELECT 1 FROM ev WHERE ev.user_id = u.user_id
           AND ev.event_ts >= u.exposed_ts + INTERVAL 30 DAY AND ev.event_ts < u.exposed_ts + INTERVAL 60 DAY
       ) AS INTEGER) AS churn_30d,
       CAST(coalesce((SELECT sum(CAST(f.amount_eur AS DECIMAL(38, 10))) FROM fees f WHERE f.user_id = u.user_id
                       AND f.txn_ts > u.exposed_ts AND f.txn_ts <= u.exposed_ts + INTERVAL 30 DAY), 0) AS DOUBLE)
         AS revenue_30d_eur,
       CAST(coalesce((SELECT sum(CAST(f.amount_eur AS DECIMAL(38, 10))) FROM fees f WHERE f.user_id = u.user_id
                       AND f.txn_ts >= u.exposed_ts - INTERVAL 30 DAY AND f.txn_ts < u.exposed_ts), 0) AS DOUBLE)
         AS pre_revenue_eur
FROM units u JOIN metric m USING (experiment_id)
