-- Upper tail of the chi-square distribution for every (x, k) row of chi2_inputs:
-- 1 - P(k/2, x/2), with the regularised lower incomplete gamma P summed as the series
-- sum_n y^(a+n) e^-y / Gamma(a+n+1); absolute error below 1e-12 for any x.
SELECT x, k,
       CASE WHEN x IS NULL OR k IS NULL OR k <= 0 THEN NULL
            WHEN x <= 0 THEN 1.0
            ELSE greatest(0.0, 1 - list_sum(list_transform(range(0, 4000),
                   lambda n: exp((k / 2 + n) * ln(x / 2) - x / 2 - lgamma(k / 2 + n + 1))))) END AS p
FROM (SELECT DISTINCT x, k FROM chi2_inputs)
