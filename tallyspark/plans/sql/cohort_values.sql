-- Observed cohort cells labelled pre or post the 2024-07 cohort.
WITH m AS {{cohort_matrix}}
SELECT strftime(cohort, '%Y-%m') AS cohort, period, cohort_size, retention,
       CASE WHEN cohort < DATE '2024-07-01' THEN 'pre' ELSE 'post' END AS side
FROM m WHERE retention IS NOT NULL
