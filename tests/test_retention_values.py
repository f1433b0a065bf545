"""Lifetime value from hand-built cohorts, on both sides of the cutoff and over all horizons."""

import math
from datetime import date

import pytest

from tallyspark.operators import retention as RT
from tallyspark.plans.retention_jobs import ltv_intervals

CUTOFF = date(2024, 7, 1)
# Retention by period of each plan's cohorts: free loses a tenth a month before the cutoff, a twentieth after.
CURVE = {("free", "pre"): lambda p: 1 - 0.05 * p, ("free", "post"): lambda p: 1 - 0.02 * p, ("plus", "pre"): lambda p: 0.9 - 0.01 * p}


@pytest.fixture(scope="module")
def values(spark):
    rows = []
    for (plan, side), curve in CURVE.items():
        for month in range(1, 7) if side == "pre" else range(7, 13):
            shift = 0.01 * (month % 3)
            rows += [(f"2024-{month:02}", plan, p, 100, curve(p) - shift, side) for p in range(13 - month)]
    return spark.createDataFrame(rows, "cohort string, plan string, period int, cohort_size long, retention double, side string")


@pytest.fixture(scope="module")
def arpu(spark):
    return spark.createDataFrame([("free", 2.0), ("plus", 10.0), ("unused", 99.0)], "plan string, arpu double")


def mean_curve(values, plan, side, n):
    cells = {}
    for r in values:
        if (r.plan, r.side) == (plan, side):
            cells.setdefault(r.period, []).append(r.retention)
    return sum(sum(c) / len(c) for p, c in cells.items() if p < n) if all(p in cells for p in range(n)) else None


def test_lifetime_value_on_both_sides(values, arpu):
    found = {(r.plan, r.side): r for r in RT.lifetime_value(RT.group_curves(values, ["plan", "side"]), arpu, ["plan", "side"]).collect()}
    assert found.keys() == CURVE.keys()
    for (plan, side), r in found.items():
        price = {"free": 2.0, "plus": 10.0}[plan]
        half, year = (mean_curve(values.collect(), plan, side, n) for n in (6, 12))
        assert r.curve_sum == pytest.approx(half) and r.ltv == pytest.approx(price * half)
        assert r.ltv_12m == (None if side == "post" else pytest.approx(price * year))


def test_intervals_over_all_horizons(values, arpu):
    found = {(r.plan, r.side, r.horizon): r for r in ltv_intervals(values, arpu, n_boot=2000).collect()}
    assert found.keys() == {(*k, h) for k in CURVE for h in (3, 6, 12)}
    for (plan, side, horizon), r in found.items():
        sums = {}
        for v in values.collect():
            if (v.plan, v.side) == (plan, side) and v.period < horizon:
                sums.setdefault(v.cohort, []).append(v.retention)
        whole = [sum(c) for c in sums.values() if len(c) == horizon]
        assert r.n_cohorts == len(whole)
        if not whole:
            assert r.ci_low is None and r.ci_high is None
            continue
        mean, price = sum(whole) / len(whole), {"free": 2.0, "plus": 10.0}[plan]
        if len(whole) == 1:
            assert r.ci_low == r.ci_high == pytest.approx(price * mean)
            continue
        spread = math.sqrt(sum((x - mean) ** 2 for x in whole) / len(whole) / len(whole))
        assert r.ci_low == pytest.approx(price * (mean - 1.96 * spread), abs=0.5 * price * spread)
        assert r.ci_high == pytest.approx(price * (mean + 1.96 * spread), abs=0.5 * price * spread)
