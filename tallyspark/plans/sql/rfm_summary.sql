-- Customers, distinct segments and mean RFM score (half to even, two decimals).
WITH s AS {{rfm_scores}}
SELECT CAST(count(*) AS BIGINT) AS customers, CAST(count(DISTINCT segment) AS BIGINT) AS segments,
       round_even(avg(rfm), 2) AS mean_score
FROM s
