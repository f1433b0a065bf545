-- Pass or fail of each ship criterion per experiment, and the first one failing.
WITH ro AS {{experiment_readout}},
imp AS {{lift_revenue_impact}},
g AS (SELECT experiment_id, bool_and(all_clear) AS guardrails_ok FROM {{guardrail_tests}} GROUP BY experiment_id),
c AS (
  SELECT ro.experiment_id, coalesce(ro.p_value < e.alpha, false) AS significant,
         coalesce(ro.lift >= e.mde, false) AS meets_mde, coalesce(ro.srm_p >= 0.01, false) AS srm_ok,
         imp.roi > 1 AS roi_ok, g.guardrails_ok, ro.decision
  FROM ro JOIN experiments e USING (experiment_id)
  LEFT JOIN imp USING (experiment_id) LEFT JOIN g USING (experiment_id)
)
SELECT *, CASE WHEN NOT significant THEN 'significant' WHEN NOT srm_ok THEN 'srm_ok'
               WHEN NOT meets_mde THEN 'meets_mde' ELSE 'all_pass' END AS reason
FROM c
