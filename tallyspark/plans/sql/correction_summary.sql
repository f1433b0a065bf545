-- Rejection counts per experiment without correction and under Bonferroni, Holm and BH.
WITH b AS {{bonferroni}},
h AS {{holm}},
bh AS {{benjamini_hochberg}}
SELECT b.experiment_id, CAST(count(*) AS BIGINT) AS m,
       CAST(count(*) FILTER (WHERE b.p_value < 0.05) AS BIGINT) AS uncorrected,
       CAST(count(*) FILTER (WHERE b.reject) AS BIGINT) AS bonferroni,
       CAST(count(*) FILTER (WHERE h.reject) AS BIGINT) AS holm,
       CAST(count(*) FILTER (WHERE bh.reject) AS BIGINT) AS bh,
       1 - power(0.95, count(*)) AS family_error
FROM b JOIN h USING (experiment_id, segment) JOIN bh USING (experiment_id, segment)
GROUP BY b.experiment_id
