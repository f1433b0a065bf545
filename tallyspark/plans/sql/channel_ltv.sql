-- Twelve-month value per channel with a full curve, at the free plan's revenue per user.
WITH c AS {{channel_retention_curves}},
full_curves AS (SELECT channel, sum(retention) AS curve_sum FROM c GROUP BY channel HAVING count(*) = 12),
arpu AS (SELECT assumed_arpu_eur AS arpu FROM plan_catalog WHERE plan = 'free')
SELECT channel, curve_sum, curve_sum * arpu AS ltv,
       CAST(row_number() OVER (ORDER BY curve_sum * arpu DESC, channel) AS INTEGER) AS ltv_rank
FROM full_curves CROSS JOIN arpu
