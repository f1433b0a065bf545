"""Known answers for the statistical expressions and multiple-testing corrections."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.functions import stats as S
from tallyspark.operators import multiple_testing as MT


def one(spark, *cols):
    return spark.range(1).select(*cols).first()


def test_wilson_interval(spark):
    lo, hi = S.wilson_interval(F.lit(50), F.lit(100))
    r = one(spark, lo.alias("lo"), hi.alias("hi"))
    assert r.lo == pytest.approx(0.403830, abs=1e-6)
    assert r.hi == pytest.approx(0.596170, abs=1e-6)
    lo, hi = S.wilson_interval(F.lit(0), F.lit(0))
    r = one(spark, lo.alias("lo"), hi.alias("hi"))
    assert (r.lo, r.hi) == (0.0, 0.0)


def test_yates_chi_square(spark):
    chi2 = S.yates_chi2_2x2(F.lit(35), F.lit(50), F.lit(15), F.lit(50))
    r = spark.range(1).select(chi2.alias("c")).select("c", S.chi2_sf("c", F.lit(1)).alias("p")).first()
    assert r.c == pytest.approx(14.44, abs=1e-9)
    assert r.p == pytest.approx(0.000144696, rel=1e-5)
    empty = one(spark, S.yates_chi2_2x2(F.lit(0), F.lit(10), F.lit(0), F.lit(10)).alias("c"))
    assert empty.c is None


def test_t_and_normal_tails(spark):
    r = one(spark, S.normal_two_sided_p(F.lit(1.96)).alias("z"),
            S.t_two_sided_p(F.lit(2.228138852), F.lit(10.0)).alias("t"),
            S.t_upper_p(F.lit(-1.0), F.lit(30.0)).alias("up"))
    assert r.z == pytest.approx(0.04999579, abs=1e-7)
    assert r.t == pytest.approx(0.05, abs=1e-8)
    assert r.up > 0.5


def test_power_known_values(spark):
    r = one(spark, S.power_at(F.lit(0.5), F.lit(1000.0), F.lit(0.03)).alias("a"),
            S.power_at(F.lit(0.5), F.lit(1000.0), F.lit(0.08)).alias("b"),
            S.power_at(F.lit(0.95), F.lit(1000.0), F.lit(0.08)).alias("out"))
    assert r.a == pytest.approx(0.268380, abs=1e-5)
    assert r.b == pytest.approx(0.948370, abs=1e-5)
    assert r.out == 0.0


def test_welch_matches_formula(spark):
    t, dof = S.welch(F.lit(3), F.lit(2.0), F.lit(1.0), F.lit(3), F.lit(5.0), F.lit(1.0))
    r = one(spark, t.alias("t"), dof.alias("d"))
    assert r.t == pytest.approx(3 / math.sqrt(2 / 3))
    assert r.d == pytest.approx(4.0)


def test_round_half_even(spark):
    r = one(spark, S.round_half_even(F.lit(0.25), 1).alias("a"), S.round_half_even(F.lit(0.35), 1).alias("b"))
    assert r.a == 0.2
    assert r.b == pytest.approx(float(np.round(0.35, 1)))


def _family(spark, ps):
    return spark.createDataFrame([("f", f"s{i}", p) for i, p in enumerate(ps)], "fam string, segment string, p_value double")


def test_corrections_known_answers(spark):
    fam = _family(spark, [0.01, 0.02, 0.5])
    b = {r.segment: r.reject for r in MT.bonferroni(fam, ["fam"]).collect()}
    h = {r.segment: r.reject for r in MT.holm(fam, ["fam"], order=["segment"]).collect()}
    bh = {r.segment: r.reject for r in MT.benjamini_hochberg(fam, ["fam"], order=["segment"]).collect()}
    assert b == {"s0": True, "s1": False, "s2": False}
    assert h == {"s0": True, "s1": True, "s2": False}
    assert bh == {"s0": True, "s1": True, "s2": False}


def test_bh_qvalues_known_answers(spark):
    fam = _family(spark, [0.9, 0.001, 0.03, 0.5, 0.02])  # deliberately out of order
    q = {r.p_value: r.q_value for r in MT.bh_qvalues(fam, ["fam"], order=["segment"]).collect()}
    expected = {0.001: 0.005, 0.02: 0.05, 0.03: 0.05, 0.5: 0.625, 0.9: 0.9}
    for p, v in expected.items():
        assert q[p] == pytest.approx(v)
        assert q[p] >= p


def test_holm_stops_at_first_failure(spark):
    fam = _family(spark, [0.001, 0.04, 0.012])
    rows = {r.p_value: r.reject for r in MT.holm(fam, ["fam"], order=["segment"]).collect()}
    # 0.001 <= 0.05/3 passes, 0.012 <= 0.05/2 passes, 0.04 <= 0.05 passes
    assert rows == {0.001: True, 0.012: True, 0.04: True}
    fam = _family(spark, [0.001, 0.03, 0.04])
    rows = {r.p_value: r.reject for r in MT.holm(fam, ["fam"], order=["segment"]).collect()}
    assert rows == {0.001: True, 0.03: False, 0.04: False}
