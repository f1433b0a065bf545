-- Two-sided Student t p-value for every (t, v) row of t_inputs (v degrees of freedom,
-- fractional allowed): 1 - I_y(1/2, v/2) with y = t^2 / (v + t^2), the regularised
-- incomplete beta summed as its power series in y from lgamma terms.
SELECT t, v,
       CASE WHEN t IS NULL OR v IS NULL OR v <= 0 THEN NULL
            WHEN t = 0 THEN 1.0
            ELSE greatest(0.0, 1 - list_sum(list_transform(range(0, 20000), lambda n:
                   exp((0.5 + n) * ln(t * t / (v + t * t)) + (v / 2) * ln(v / (v + t * t))
                       - lgamma(v / 2) + lgamma(v / 2 + 0.5 + n) - lgamma(1.5 + n))))) END AS p
FROM (SELECT DISTINCT t, v FROM t_inputs)
