-- Value per plan and side over the six months that both sides have, and over twelve where they exist.
WITH c AS {{plan_retention_curves}},
sums AS (
  SELECT plan, side, sum(retention) FILTER (WHERE period < 6) AS curve_sum,
         CASE WHEN count(*) FILTER (WHERE period < 12) = 12 THEN sum(retention) FILTER (WHERE period < 12) END AS year_sum
  FROM c GROUP BY plan, side HAVING count(*) FILTER (WHERE period < 6) = 6
),
v AS (
  SELECT s.plan, s.side, s.curve_sum, p.assumed_arpu_eur AS arpu, s.curve_sum * p.assumed_arpu_eur AS ltv,
         s.year_sum * p.assumed_arpu_eur AS ltv_12m
  FROM sums s JOIN plan_catalog p USING (plan)
),
g AS (
  SELECT plan, max(CASE WHEN side = 'post' THEN ltv END) - max(CASE WHEN side = 'pre' THEN ltv END) AS gain,
         max(CASE WHEN side = 'pre' THEN ltv END) AS pre_ltv
  FROM v GROUP BY plan
)
SELECT v.plan, v.side, v.curve_sum, v.arpu, v.ltv, v.ltv_12m, g.gain,
       CASE WHEN g.pre_ltv <> 0 THEN 100.0 * g.gain / g.pre_ltv END AS gain_pct
FROM v JOIN g USING (plan)
