-- Each plan's value against the free plan on the same side, as revenue and retention ratios.
WITH l AS {{lifetime_value}},
f AS (SELECT side, ltv AS ltv_free, arpu AS arpu_free, curve_sum AS curve_free FROM l WHERE plan = 'free')
SELECT l.plan, l.side,
       CASE WHEN ltv_free <> 0 THEN ltv / ltv_free END AS ltv_ratio,
       CASE WHEN arpu_free <> 0 THEN arpu / arpu_free END AS arpu_ratio,
       CASE WHEN curve_free <> 0 THEN curve_sum / curve_free END AS retention_ratio
FROM l JOIN f USING (side)
