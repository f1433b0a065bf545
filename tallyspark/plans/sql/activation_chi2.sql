-- Activation of referral against paid_social users: Yates-corrected 2x2 chi-square.
WITH flags AS {{funnel_user_flags}},
c AS (
  SELECT count(*) FILTER (WHERE channel = 'referral') AS na, coalesce(sum(f5) FILTER (WHERE channel = 'referral'), 0) AS sa,
         count(*) FILTER (WHERE channel = 'paid_social') AS nb, coalesce(sum(f5) FILTER (WHERE channel = 'paid_social'), 0) AS sb
  FROM flags
),
cells AS (
  SELECT *,
         CASE WHEN na > 0 AND nb > 0 AND sa + sb > 0 AND sa + sb < na + nb THEN
           power(greatest(abs(sa - na * (sa + sb) / (na + nb)) - 0.5, 0), 2) / (na * (sa + sb) / (na + nb))
           + power(greatest(abs(sb - nb * (sa + sb) / (na + nb)) - 0.5, 0), 2) / (nb * (sa + sb) / (na + nb))
           + power(greatest(abs((na - sa) - na * (na + nb - sa - sb) / (na + nb)) - 0.5, 0), 2) / (na * (na + nb - sa - sb) / (na + nb))
           + power(greatest(abs((nb - sb) - nb * (na + nb - sa - sb) / (na + nb)) - 0.5, 0), 2) / (nb * (na + nb - sa - sb) / (na + nb))
         END AS chi2
  FROM c
),
chi2_inputs AS (SELECT chi2 AS x, 1 AS k FROM cells),
chi2_tail AS {{_chi2_tail}}
SELECT CAST(na AS BIGINT) AS n_a, CAST(sa AS BIGINT) AS act_a, CASE WHEN na > 0 THEN sa / na END AS rate_a,
       CAST(nb AS BIGINT) AS n_b, CAST(sb AS BIGINT) AS act_b, CASE WHEN nb > 0 THEN sb / nb END AS rate_b,
       chi2, chi2_tail.p AS p_value, chi2_tail.p < 0.05 AS significant
FROM cells LEFT JOIN chi2_tail ON chi2_tail.x = cells.chi2 AND chi2_tail.k = 1
