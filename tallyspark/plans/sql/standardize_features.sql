-- Z-scores of the six clustering features with the population SD (0 for a constant feature).
WITH f AS {{user_features}},
m AS (
  SELECT avg(monthly_tx_count) AS m1, stddev_pop(monthly_tx_count) AS s1,
         avg(avg_tx_value_eur) AS m2, stddev_pop(avg_tx_value_eur) AS s2,
         avg(savings_balance_eur) AS m3, stddev_pop(savings_balance_eur) AS s3,
         avg(logins_per_week) AS m4, stddev_pop(logins_per_week) AS s4,
         avg(p2p_transfers_month) AS m5, stddev_pop(p2p_transfers_month) AS s5,
         avg(tenure_days) AS m6, stddev_pop(tenure_days) AS s6
  FROM f
)
SELECT user_id,
       CASE WHEN s1 > 0 THEN (monthly_tx_count - m1) / s1 ELSE 0.0 END AS z_tx,
       CASE WHEN s2 > 0 THEN (avg_tx_value_eur - m2) / s2 ELSE 0.0 END AS z_tx_value,
       CASE WHEN s3 > 0 THEN (savings_balance_eur - m3) / s3 ELSE 0.0 END AS z_savings,
       CASE WHEN s4 > 0 THEN (logins_per_week - m4) / s4 ELSE 0.0 END AS z_logins,
       CASE WHEN s5 > 0 THEN (p2p_transfers_month - m5) / s5 ELSE 0.0 END AS z_p2p,
       CASE WHEN s6 > 0 THEN (tenure_days - m6) / s6 ELSE 0.0 END AS z_tenure
FROM f CROSS JOIN m
