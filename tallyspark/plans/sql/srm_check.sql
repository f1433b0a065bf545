-- Arm counts of each experiment against an even split: chi-square without correction.
WITH u AS {{experiment_units}},
c AS (
  SELECT experiment_id, count(*) FILTER (WHERE arm = 'control') AS n_control,
         count(*) FILTER (WHERE arm = 'treatment') AS n_treatment
  FROM u GROUP BY experiment_id
),
s AS (SELECT *, power(n_control - n_treatment, 2) / (n_control + n_treatment) AS chi2 FROM c),
chi2_inputs AS (SELECT chi2 AS x, 1 AS k FROM s),
chi2_tail AS {{_chi2_tail}}
SELECT experiment_id, CAST(n_control AS BIGINT) AS n_control, CAST(n_treatment AS BIGINT) AS n_treatment,
       chi2, chi2_tail.p AS p_value, chi2_tail.p < 0.01 AS srm
FROM s JOIN chi2_tail ON chi2_tail.x = s.chi2 AND chi2_tail.k = 1
