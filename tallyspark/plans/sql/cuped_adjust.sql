-- Covariate-adjusted 30-day revenue per unit: y - theta * pre-period revenue, with theta
-- = sample covariance / population variance over the experiment's control units.
WITH u AS {{experiment_units}},
t AS (
  SELECT experiment_id, CASE WHEN var_pop(pre_revenue_eur) > 0
                             THEN covar_samp(revenue_30d_eur, pre_revenue_eur) / var_pop(pre_revenue_eur)
                             ELSE 0.0 END AS theta
  FROM u WHERE arm = 'control' GROUP BY experiment_id
)
SELECT u.experiment_id, u.user_id, u.arm, u.revenue_30d_eur AS y, u.pre_revenue_eur AS x,
       coalesce(t.theta, 0.0) AS theta, u.revenue_30d_eur - coalesce(t.theta, 0.0) * u.pre_revenue_eur AS y_adj
FROM u LEFT JOIN t USING (experiment_id)
