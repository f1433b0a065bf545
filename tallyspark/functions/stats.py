"""Statistical column expressions: distribution tails and the test statistics built on them.

The special functions come from Apache Commons Math, which ships with Spark, reached
through ``try_reflect`` so that p-values are computed on the executors without a Python
UDF. ``try_reflect`` is non-deterministic for Catalyst, so these expressions belong in
projections *after* aggregation, never inside an aggregate or before a filter that
should reach the scan. Constant quantiles are folded on the driver with
``statistics.NormalDist``.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"
_SQRT2 = math.sqrt(2.0)


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def _special(cls: str, method: str, *args) -> Column:
    return F.try_reflect(F.lit(cls), F.lit(method), *[_c(a).cast("double") for a in args]).cast("double")


def div(a, b) -> Column:
    """a / b as double, null when b is 0 or null (ANSI-safe)."""
    return F.try_divide(_c(a).cast("double"), _c(b).cast("double"))


def z_quantile(q: float) -> float:
    """Standard normal quantile, folded to a constant."""
    return NormalDist().inv_cdf(q)


def erfc(x) -> Column:
    return _special(_ERF, "erfc", x)


def normal_cdf(x) -> Column:
    """Phi(x)."""
    return F.lit(0.5) * erfc(-_c(x) / F.lit(_SQRT2))


def normal_two_sided_p(z) -> Column:
    """2 * (1 - Phi(|z|))."""
    return erfc(F.abs(_c(z)) / F.lit(_SQRT2))


def chi2_sf(x, dof) -> Column:
    """Upper tail of the chi-square distribution; null for a null statistic or dof < 1."""
    x, dof = _c(x), _c(dof)
    return F.when(x.isNotNull() & (dof >= 1),
                  _special(_GAMMA, "regularizedGammaQ", dof / 2.0, x / 2.0))


def t_two_sided_p(t, dof) -> Column:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom."""
    t, dof = _c(t), _c(dof)
    return F.when(t.isNotNull() & (dof > 0),
                  _special(_BETA, "regularizedBeta", dof / (dof + t * t), dof / 2.0, 0.5))


def t_upper_p(t, dof) -> Column:
    """One-sided p-value P(T >= t)."""
    t = _c(t)
    half = t_two_sided_p(t, dof) / 2.0
    return F.when(t >= 0, half).otherwise(F.lit(1.0) - half)


def wilson_interval(successes, total, z: float = 1.96) -> tuple[Column, Column]:
    """Wilson score interval of successes/total as fractions; (0, 0) when total is 0."""
    s, n = _c(successes).cast("double"), _c(total).cast("double")
    p = div(s, n)
    z2 = z * z
    centre = p + F.lit(z2) / (2 * n)
    half = F.lit(z) * F.sqrt(p * (1 - p) / n + F.lit(z2) / (4 * n * n))
    denom = 1 + F.lit(z2) / n
    low = F.when(n > 0, (centre - half) / denom).otherwise(F.lit(0.0))
    high = F.when(n > 0, (centre + half) / denom).otherwise(F.lit(0.0))
    return low, high


def yates_chi2_2x2(s_a, n_a, s_b, n_b) -> Column:
    """Yates-corrected Pearson statistic of the table [[s_a, n_a-s_a], [s_b, n_b-s_b]].

    Each cell contributes max(|O - E| - 0.5, 0)^2 / E. Null when an expected count is 0.
    """
    s_a, n_a, s_b, n_b = (_c(v).cast("double") for v in (s_a, n_a, s_b, n_b))
    total = n_a + n_b
    succ = s_a + s_b
    fail = total - succ
    cells = [
        (s_a, n_a * succ / total), (n_a - s_a, n_a * fail / total),
        (s_b, n_b * succ / total), (n_b - s_b, n_b * fail / total),
    ]
    stat = None
    for observed, expected in cells:
        term = F.pow(F.greatest(F.abs(observed - expected) - 0.5, F.lit(0.0)), 2) / expected
        stat = term if stat is None else stat + term
    ok = (total > 0) & (n_a * succ > 0) & (n_a * fail > 0) & (n_b * succ > 0) & (n_b * fail > 0)
    return F.when(ok, stat)


def unpooled_z(s_c, n_c, s_t, n_t) -> Column:
    """(p_t - p_c) / sqrt(p_c(1-p_c)/n_c + p_t(1-p_t)/n_t); null when the SE is 0 or undefined."""
    p_c, p_t = div(s_c, n_c), div(s_t, n_t)
    var = p_c * (1 - p_c) / _c(n_c) + p_t * (1 - p_t) / _c(n_t)
    return F.when(var > 0, (p_t - p_c) / F.sqrt(var))


def welch(n_a, mean_a, var_a, n_b, mean_b, var_b) -> tuple[Column, Column]:
    """Welch t of (b - a) and its Welch-Satterthwaite degrees of freedom."""
    qa = _c(var_a) / _c(n_a)
    qb = _c(var_b) / _c(n_b)
    se2 = qa + qb
    t = F.when(se2 > 0, (_c(mean_b) - _c(mean_a)) / F.sqrt(se2))
    dof = F.when(se2 > 0, se2 * se2 / (qa * qa / (_c(n_a) - 1) + qb * qb / (_c(n_b) - 1)))
    valid = (_c(n_a) >= 2) & (_c(n_b) >= 2)
    return F.when(valid, t), F.when(valid, dof)


def pooled_variance(n_a, var_a, n_b, var_b) -> Column:
    """((n_a-1) v_a + (n_b-1) v_b) / (n_a + n_b - 2)."""
    return div((_c(n_a) - 1) * _c(var_a) + (_c(n_b) - 1) * _c(var_b), _c(n_a) + _c(n_b) - 2)


def power_at(p, n, mde, alpha: float = 0.05) -> Column:
    """Power of a two-arm rate test: Phi(d / sqrt(2 pb (1-pb) / n) - z_{1-alpha/2}), pb = p + d/2.

    0 when p + d leaves (0, 1).
    """
    p, n, d = _c(p), _c(n), _c(mde)
    pb = p + d / 2
    inside = (p + d > 0) & (p + d < 1)
    value = normal_cdf(d / F.sqrt(2 * pb * (1 - pb) / n) - F.lit(z_quantile(1 - alpha / 2)))
    return F.when(inside, value).otherwise(F.lit(0.0))


def round_half_even(c, digits: int) -> Column:
    """Round half to even at ``digits`` decimals the way NumPy does: rint(x * 10^d) / 10^d."""
    scale = float(10 ** digits)
    return F.rint(_c(c) * scale) / scale
