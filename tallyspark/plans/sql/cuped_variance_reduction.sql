-- Share of control-arm revenue variance removed by the covariate adjustment.
WITH a AS {{cuped_adjust}}
SELECT experiment_id, CASE WHEN var_pop(y) > 0 THEN 100.0 * (1 - var_pop(y_adj) / var_pop(y)) ELSE 0.0 END AS reduction_pct
FROM a WHERE arm = 'control' GROUP BY experiment_id
