"""Funnel operators on small hand-built event logs, checked against a direct Python rule."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import funnel as FN
from tallyspark.operators.events import clean_events
from tallyspark.sources.tables import SCHEMAS

STEPS = FN.ONBOARDING_STEPS
T0 = datetime(2024, 3, 1, 12, 0, 0)


def ev(i, user, name, hours, received_extra=0.0):
    ts = T0 + timedelta(hours=hours)
    return (i, user, name, ts, ts + timedelta(seconds=5 + received_extra), "ios", "1.0", None, None)


def brute_force(rows):
    """Reference rule written directly in Python."""
    first = {}
    for r in sorted(rows, key=lambda r: r[4]):
        if r[1] is not None:
            first.setdefault(r[0], r)
    by_user = {}
    for r in first.values():
        name = "_".join(r[2].strip().lower().split())
        by_user.setdefault(r[1], []).append((name, r[3]))
    out = {}
    for user, evs in by_user.items():
        starts = [t for n, t in evs if n == STEPS[0]]
        if not starts:
            continue
        chain = [min(starts)]
        for step in STEPS[1:]:
            cand = [t for n, t in evs if n == step and chain[-1] < t <= chain[0] + timedelta(days=7)]
            if not cand:
                break
            chain.append(min(cand))
        out[user] = len(chain)
    return out


@pytest.fixture()
def odd_events():
    rows = [
        ev(1, 1, "app_install", 0), ev(2, 1, " Registration", 1), ev(3, 1, "KYC START", 2),
        ev(4, 1, "kyc_complete", 3), ev(5, 1, "card_ordered", 4), ev(6, 1, "first_tx", 5),
        ev(6, 1, "first_tx", 5, received_extra=3600),            # redelivered copy
        ev(6, 1, "first_tx", 5, received_extra=3600),            # exact replay
        ev(10, 2, "app_install", 0), ev(11, 2, "registration", 0),  # same instant: not strictly later
        ev(12, 2, "registration", 2), ev(13, 2, "kyc_start", 24 * 8),  # beyond seven days
        ev(20, 3, "registration", 1),                           # no install: not in the funnel
        ev(30, 4, "app_install", 10), ev(31, 4, "app_install", 0),   # earliest install wins
        ev(32, 4, "registration", 5), ev(33, 4, "first_tx", 6),      # skips steps: path ends
        ev(40, None, "app_install", 0),                          # anonymous: ignored
        ev(50, 5, "APP_INSTALL ", 0), ev(51, 5, "registration", 24 * 7),  # exactly seven days
    ]
    return rows


def test_step_times_match_brute_force(spark, odd_events):
    df = spark.createDataFrame(odd_events, SCHEMAS["app_events"])
    times = FN.step_times(clean_events(df, names=STEPS), STEPS)
    flags = FN.flags_from_times(times, 6).collect()
    got = {r.user_id: sum(r[f"f{k}"] for k in range(6)) for r in flags}
    assert got == brute_force(odd_events)
    assert got == {1: 6, 2: 2, 4: 2, 5: 2}


def test_funnel_metrics_known_counts(spark):
    # 100 users reaching 100, 80, 60, 40, 30, 20 steps.
    reach = [6] * 20 + [5] * 10 + [4] * 10 + [3] * 20 + [2] * 20 + [1] * 20
    rows = [tuple([i] + [int(k < r) for k in range(6)]) for i, r in enumerate(reach)]
    flags = spark.createDataFrame(rows, "user_id long, f0 int, f1 int, f2 int, f3 int, f4 int, f5 int")
    m = FN.funnel_metrics(flags, STEPS)
    got = {r.step_index: r for r in m.collect()}
    assert [got[k].users for k in range(6)] == [100, 80, 60, 40, 30, 20]
    assert got[5].overall_pct == pytest.approx(20.0)
    assert got[0].step_pct == 100.0 and got[0].drop_off == 0 and (got[0].ci_low, got[0].ci_high) == (1.0, 1.0)
    d = FN.biggest_drops(m).first()
    assert d.drop_step_index == 1 and d.drop_users == 20
    assert d.low_step_index == 3
    s = {r.step_index: r for r in FN.funnel_summary(m).collect()}
    assert s[5].overall == "20.0%" and s[1].step_conversion == "80.0%"


def test_funnel_metrics_fails_when_users_rise(spark):
    rows = [(i, 1, int(i < 60), int(i < 70), 0, 0, 0) for i in range(100)]
    flags = spark.createDataFrame(rows, "user_id long, f0 int, f1 int, f2 int, f3 int, f4 int, f5 int")
    with pytest.raises(Exception, match="rise"):
        FN.funnel_metrics(flags, STEPS).collect()


def test_contingency_two_values_uses_yates(spark):
    cells = spark.createDataFrame([("d", 1, "a", 50, 35), ("d", 1, "b", 50, 15),
                                   ("d", 2, "a", 50, 50), ("d", 2, "b", 50, 50),
                                   ("d", 3, "a", 50, 10)], "dimension string, step_index int, value string, n long, s long")
    out = {r.step_index: r for r in FN.contingency_tests(cells, ["dimension", "step_index"]).collect()}
    assert out[1].chi2 == pytest.approx(14.44) and out[1].dof == 1
    assert (out[2].chi2, out[2].dof, out[2].p_value) == (0.0, 0, 1.0)
    assert 3 not in out


def test_time_to_convert_percentiles(spark):
    rows = [(i, 1, T0, T0 + timedelta(hours=h), "x") for i, h in enumerate([1, 2, 4, 8])]
    rows += [(10, 1, T0, T0 + timedelta(hours=3), None)]
    flags = spark.createDataFrame(rows, "user_id long, f5 int, t0 timestamp_ntz, t5 timestamp_ntz, channel string")
    out = {r.channel: r for r in FN.time_to_convert(flags).collect()}
    assert out["x"].median_h == pytest.approx(3.0)
    assert out["x"].p25_h == pytest.approx(1.75)
    assert out[None].n == 1 and out[None].median_h == pytest.approx(3.0)
    assert out["x"].slow_fast_ratio == pytest.approx(1.0)


def test_activation_trend_rolling_mean(spark):
    weeks = [datetime(2024, 1, 1), datetime(2024, 1, 8), datetime(2024, 1, 29)]
    rows = [(i, T0.replace(year=w.year, month=w.month, day=w.day), i % 2) for i, w in enumerate(weeks)]
    flags = spark.createDataFrame(rows, "user_id long, t0 timestamp_ntz, f5 int")
    out = {r.week_start.isoformat(): r for r in FN.activation_trend(flags).collect()}
    assert out["2024-01-08"].rolling_rate == pytest.approx(0.5)
    assert out["2024-01-29"].rolling_rate == pytest.approx(0.5)  # weeks 1-8 and 1-29 within four weeks


def test_step_times_survive_repartitioning(spark, odd_events):
    df = spark.createDataFrame(odd_events, SCHEMAS["app_events"])
    a = FN.step_times(clean_events(df, names=STEPS), STEPS)
    b = FN.step_times(clean_events(df.repartition(7, F.rand(3)), names=STEPS), STEPS)
    assert sorted(a.collect()) == sorted(b.collect())
