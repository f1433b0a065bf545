-- Count, mean, sample SD, minimum, quartiles (linear interpolation) and maximum per feature.
WITH f AS {{user_features}},
long AS (
  UNPIVOT (SELECT user_id, monthly_tx_count, avg_tx_value_eur, savings_balance_eur, logins_per_week,
                  p2p_transfers_month, tenure_days, monthly_revenue FROM f)
  ON monthly_tx_count, avg_tx_value_eur, savings_balance_eur, logins_per_week, p2p_transfers_month,
     tenure_days, monthly_revenue
  INTO NAME feature VALUE v
)
SELECT feature, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long GROUP BY feature
