-- Size and month 1, 3 and 6 retention per cohort, with its side of the cutoff.
WITH v AS {{cohort_values}}
SELECT cohort, max(cohort_size) AS cohort_size,
       max(CASE WHEN period = 1 THEN retention END) AS m1,
       max(CASE WHEN period = 3 THEN retention END) AS m3,
       max(CASE WHEN period = 6 THEN retention END) AS m6,
       max(side) = 'post' AS post
FROM v GROUP BY cohort
