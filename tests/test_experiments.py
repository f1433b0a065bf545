"""Experiment operators on built units with planted effects and known answers."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.operators import experiments as E
from tallyspark.operators import funnel as FN
from tallyspark.operators import resampling as R
from tallyspark.sources.tables import SCHEMAS

START = datetime(2024, 3, 1)


def units_df(spark, rates=(0.5, 0.6), n=1000, churn=(0.1, 0.1), seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for arm, p, c in (("control", rates[0], churn[0]), ("treatment", rates[1], churn[1])):
        for i in range(n):
            x = float(rng.uniform(0, 10))
            rows.append(("e1", len(rows) + 1, arm, START + timedelta(hours=len(rows) % 700), int(rng.random() < p),
                         int(rng.random() < c), x * 2 + float(rng.normal(0, 1)), x))
    return spark.createDataFrame(rows, "experiment_id string, user_id long, arm string, exposed_ts timestamp_ntz, "
                                       "converted int, churn_30d int, revenue_30d_eur double, pre_revenue_eur double")


@pytest.fixture(scope="module")
def registry(spark):
    row = ("e1", "t", "onboarding", START, START + timedelta(days=30), "registration", "kyc_complete_7d",
           ["churn_30d", "revenue_30d_eur"], 0.05, 0.05, 0.8, 0.5, "done", "h")
    return spark.createDataFrame([row], SCHEMAS["experiments"])


def test_planted_lift_detected(spark, registry):
    u = units_df(spark)
    t = E.conversion_test(u, registry).first()
    assert t.p_value < 0.05 and t.significant and t.abs_lift > 0
    srm = E.srm_check(u).first()
    assert srm.chi2 == 0.0 and not srm.srm
    ci = R.lift_bootstrap_ci(u, 300).first()
    se = (0.25 / 1000 + 0.24 / 1000) ** 0.5
    assert ci.ci_low < t.abs_lift < ci.ci_high
    assert ci.ci_low == pytest.approx(t.abs_lift - 1.96 * se, abs=0.4 * se)
    ro = E.readout(u, registry).first()
    assert ro.decision == ("ship" if ro.lift >= 0.05 else "iterate")


def test_bootstrap_does_not_depend_on_partitioning(spark):
    u = units_df(spark, n=200)
    a = R.lift_bootstrap_ci(u, 100).first()
    b = R.lift_bootstrap_ci(u.repartition(7), 100).first()
    assert (a.ci_low, a.ci_high) == (b.ci_low, b.ci_high)


@pytest.mark.parametrize("control, treatment", [((1, 166), (3, 141)), ((40, 400), (70, 380)), ((5, 50), (5, 50))])
def test_bootstrap_bounds_against_the_exact_distribution(spark, control, treatment):
    # A replicate's conversions are binomial in each arm, so the difference has a distribution that can be
    # written down; with 2,000 replicates the bounds must lie close to its 2.5th and 97.5th percentile.
    rows = [("e1", arm, int(i < s)) for arm, (s, n) in (("control", control), ("treatment", treatment)) for i in range(n)]
    found = R.lift_bootstrap_ci(spark.createDataFrame(rows, "experiment_id string, arm string, converted int")).first()
    mass = lambda s, n: [math.comb(n, k) * (s / n) ** k * (1 - s / n) ** (n - k) for k in range(n + 1)]
    (sc, nc), (st, nt) = control, treatment
    chance = np.outer(mass(st, nt), mass(sc, nc)).ravel()
    value = (np.arange(nt + 1)[:, None] / nt - np.arange(nc + 1)[None, :] / nc).ravel()
    order = np.argsort(value)
    at = lambda q: value[order][np.searchsorted(np.cumsum(chance[order]), q)]
    slack = 0.1 * math.sqrt(sc / nc * (1 - sc / nc) / nc + st / nt * (1 - st / nt) / nt)
    assert found.lift == pytest.approx(st / nt - sc / nc)
    assert at(0.015) - slack <= found.ci_low <= at(0.035) + slack
    assert at(0.965) - slack <= found.ci_high <= at(0.985) + slack


def test_early_stop_keeps_a_crossing_that_ends_below_the_bound(spark):
    looks = [("a", 1, 10, 4.1), ("a", 2, 20, 2.5), ("a", 3, 30, 1.0), ("a", 4, 40, 1.9), ("b", 1, 5, None), ("b", 2, 6, 2.4), ("b", 3, 7, -2.0),
             ("b", 4, 9, -2.5), *(("none", i, 0, None) for i in (1, 2, 3, 4))]
    table = spark.createDataFrame([(*r, 2.024 * math.sqrt(4 / r[1])) for r in looks], "experiment_id string, look int, units long, z double, bound double")
    bounded = E.bounded_looks(table)
    found = {(r.experiment_id, r.method): tuple(r)[2:] for r in E.early_stop(bounded).collect()}
    assert found == {("a", "obrien_fleming"): (1, 4.1, 40, 30, False), ("a", "pocock"): (1, 4.1, 40, 30, False),
                     ("b", "obrien_fleming"): (4, -2.5, 9, 0, True), ("b", "pocock"): (2, 2.4, 9, 3, True),
                     ("none", "obrien_fleming"): (None, None, 0, 0, False), ("none", "pocock"): (None, None, 0, 0, False)}
    alphas = {r.nominal_alpha for r in bounded.where("method = 'pocock'").collect()}
    assert len(alphas) == 1 and alphas.pop() == pytest.approx(0.0182, abs=1e-4)


def test_guardrail_clean_then_violated(spark, registry):
    clean = {r.metric: r for r in E.guardrail_tests(units_df(spark, churn=(0.1, 0.1)), registry).collect()}
    assert not clean["churn_30d"].violated
    bad = {r.metric: r for r in E.guardrail_tests(units_df(spark, churn=(0.1, 0.2)), registry).collect()}
    assert bad["churn_30d"].violated and not bad["churn_30d"].all_clear


def test_cuped_reduces_variance_when_covariate_predicts(spark):
    adj = E.cuped_adjust(units_df(spark))
    red = E.cuped_variance_reduction(adj).first().reduction_pct
    assert red > 50
    flat = units_df(spark).withColumn("pre_revenue_eur", F.rand(5))
    assert E.cuped_variance_reduction(E.cuped_adjust(flat)).first().reduction_pct < 5
    tests = {r.version: r for r in E.cuped_test(adj).collect()}
    assert set(tests) == {"raw", "adjusted"}


def test_hash_buckets_ignore_row_order(spark):
    u = units_df(spark, n=300)
    a = sorted(E.hash_buckets(u, 101).collect())
    b = sorted(E.hash_buckets(u.orderBy(F.desc("user_id")).repartition(3), 101).collect())
    assert a == b and len(a) == 2 * 101
    big = spark.createDataFrame([("e", 4_000_000_000, "control", 1.0)], "experiment_id string, user_id long, arm string, revenue_30d_eur double")
    filled = [r for r in E.hash_buckets(big, 101).collect() if r.units]
    assert filled[0].bucket == (4_000_000_000 * 2654435761) % 101


def test_sample_size_known_answers(spark):
    def flags_with_rate(p, n=1000):
        k = int(round(p * n))
        return spark.createDataFrame([(i, int(i < k), START, "c") for i in range(n)],
                                     "user_id long, f3 int, t0 timestamp_ntz, channel string")
    got = {}
    for p, mde in ((0.5, 0.10), (0.5, 0.05), (0.566, 0.05)):
        row = [r for r in FN.sample_size_plan(flags_with_rate(p), mde=mde).collect() if r.channel == "all"][0]
        got[(p, mde)] = row.n_per_arm
    assert got == {(0.5, 0.10): 388, (0.5, 0.05): 1565, (0.566, 0.05): 1517}


def test_sequential_bounds(spark, registry):
    looks = {r.look: r for r in E.sequential_looks(units_df(spark, n=200), registry).collect()}
    assert [round(looks[i].bound, 6) for i in range(1, 5)] == [4.048, 2.862368, 2.337114, 2.024]
    assert looks[4].units == 400 and looks[1].units <= looks[2].units


def test_detectable_effect_consistent_with_power(spark):
    counts = spark.createDataFrame([("e", 1000, 1000, 500, 500)],
                                   "experiment_id string, n_control long, n_treatment long, conv_control long, conv_treatment long")
    d = E.detectable_effect(counts).first().min_detectable
    from tallyspark.functions import stats as S
    p = spark.range(1).select(S.power_at(F.lit(0.5), F.lit(1000.0), F.lit(d)).alias("a"),
                              S.power_at(F.lit(0.5), F.lit(1000.0), F.lit(d - 1e-6)).alias("b")).first()
    assert p.a >= 0.8 > p.b


def test_aa_test_is_calibrated(spark):
    u = units_df(spark, rates=(0.3, 0.3), n=500)
    out = R.aa_test(u, 400).first()
    assert out.n_iter == 400 and abs(out.fpr - 0.05) < 0.04 and out.ks < 0.15
