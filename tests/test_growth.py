"""Referral reach, dormancy and upgrade prediction against brute force on small made-up tables."""

import random
from datetime import date, datetime, timedelta

import pytest

from tallyspark.operators import propensity as PR
from tallyspark.operators.activity import dormancy
from tallyspark.operators.referrals import referral_reach


def reach(links, start):
    """Users found from ``start`` and the number of steps to the farthest."""
    found, frontier, steps = {start}, {start}, 0
    while frontier := {u for u, r in links if r in frontier} - found:
        found |= frontier
        steps += 1
    return found - {start}, steps


def expected_reach(users, activated):
    ids = {u for u, _ in users}
    links = {(u, r) for u, r in users if r in ids and r != u}
    result = {}
    for start in {r for _, r in links}:
        found, steps = reach(links, start)
        result[start] = (sum(r == start for _, r in links), len(found), steps, len(found & activated))
    return result


def random_network(seed, n, circles):
    draw = random.Random(seed)
    users = [(i, draw.choice([None, draw.randrange(n), draw.randrange(max(i, 1))])) for i in range(n)]
    return users if circles else [(u, r if r is not None and r < u else None) for u, r in users]


@pytest.mark.parametrize("users", [
    [(i, i - 1 if i else None) for i in range(70)],                           # a chain
    [(i, (i - 1) // 3 if i else None) for i in range(60)],                    # a tree
    [(i, (i - 1) % 9) for i in range(9)],                                     # a circle
    [(i, (i + 1) % 6) for i in range(6)] + [(10, 3), (11, 10), (12, 11), (13, 12), (14, 13), (20, None), (21, 20), (30, 31), (31, 30)],
    [(1, 1), (2, 99), (3, None), (4, 3)],                                     # no link to oneself or to strangers
    [(1, None)],
    random_network(1, 80, False), random_network(2, 80, True), random_network(3, 60, True),
])
def test_referral_reach_equals_brute_force(spark, users):
    activated = {u for u, _ in users if u % 3 == 0}
    made = spark.createDataFrame(users, "user_id long, referrer_user_id long")
    found = referral_reach(made, spark.createDataFrame([(u,) for u in [*activated, 1000]], "user_id long")).collect()
    assert {r.user_id: (r.direct, r.reached, r.generations, r.activated) for r in found} == expected_reach(users, activated)


def test_dormancy_equals_brute_force(spark):
    draw, dates = random.Random(5), ["2024-04-01", "2024-05-01", "2024-06-01"]
    rows = [(draw.randrange(60), datetime(2024, 1, 1) + timedelta(days=draw.choice([draw.randrange(180), draw.randrange(30)]), hours=draw.randrange(24))) for _ in range(150)]
    rows += [(500, datetime(2024, 1, 2)), (500, datetime(2024, 4, 1)), (501, datetime(2024, 1, 1, 23)), (501, datetime(2024, 4, 30, 23)),
             (502, datetime(2024, 1, 1)), (502, datetime(2024, 5, 1)), (None, datetime(2024, 1, 1)), rows[0]]
    expected = {}
    for d in map(datetime.fromisoformat, dates):
        mine = {u: [t for v, t in rows if v == u] for u, _ in rows if u is not None}
        dormant = {u for u, ts in mine.items() if any(t < d for t in ts) and not any(d - timedelta(90) <= t < d for t in ts)}
        back = {u for u in dormant if any(d <= t < d + timedelta(30) for t in mine[u])}
        expected[d.date()] = (len(dormant), len(back), len(back) / len(dormant) if dormant else None)
    found = dormancy(spark.createDataFrame(rows, "user_id long, event_ts timestamp_ntz").repartition(3), dates).collect()
    assert {r.as_of: (r.dormant_users, r.reactivated, r.rate) for r in found} == expected
    nobody = dormancy(spark.createDataFrame([], "user_id long, event_ts timestamp_ntz"), dates).collect()
    assert {tuple(r) for r in nobody} == {(date.fromisoformat(d), 0, 0, None) for d in dates}


def made_signals(spark, seed=1, n=600):
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        views, noise, less = draw.gauss(0, 1), draw.gauss(0, 1), draw.choice([None, 1.0])
        rows.append((i, i % 2 == 0, draw.random() < 1 / (1 + 2.7 ** (1 - 2 * views + 2 * (less or 0))), views, noise, less, 1.0))
    return spark.createDataFrame(rows, "user_id long, learn boolean, upgraded boolean, views double, noise double, less double, same double")


def test_prediction_ranks_users_and_names_signals(spark):
    scored, signals = PR.predict(made_signals(spark), "upgraded", "learn")
    rows = scored.collect()
    yes, no = [r.probability for r in rows if r.upgraded], [r.probability for r in rows if not r.upgraded]
    assert len(rows) == 300 and sum((a > b) + (a == b) / 2 for a in yes for b in no) / len(yes) / len(no) > 0.8
    told = {r.signal: (r.direction, r.strength) for r in signals.collect()}
    assert told["views"][0] == "raises" and told["less"][0] == "lowers" and told["same"] == ("none", 0.0)
    assert min(told["views"][1], told["less"][1]) > 2 * told["noise"][1]


def test_prediction_without_both_outcomes(spark):
    signals = made_signals(spark)
    scored, told = PR.predict(signals.where("not learn or not upgraded"), "upgraded", "learn")
    assert {r.probability for r in scored.collect()} == {0.0} and {r.strength for r in told.collect()} == {0.0}
    scored, _ = PR.predict(signals.where("not learn"), "upgraded", "learn")
    assert {r.probability for r in scored.collect()} == {0.0}


def test_later_rows_of_scored_users_change_nothing(spark, sf001, scratch):
    # A copy of the tables without anything that scored users did after their first 30 days, but for their
    # plan changes, which only tell whether they upgraded.
    from pyspark.sql import functions as F
    from tallyspark.plans.growth_jobs import upgrade_propensity
    from tallyspark.sources.tables import SCHEMAS, Tables, table_path
    t = Tables(spark, sf001)
    first = t.app_users.where("signup_ts >= '2024-07-01'").select("user_id", (F.col("signup_ts") + F.expr("INTERVAL 30 DAYS")).alias("until"))
    for name, time in {"app_users": None, "app_events": "event_ts", "card_txns": "txn_ts", "balance_snapshots": "snapshot_date", "plan_changes": None}.items():
        rows = getattr(t, name)
        if time:
            rows = rows.join(first, "user_id", "left").where(f"until is null or {time} <= until").select(*SCHEMAS[name].names)
        rows.write.parquet(table_path(scratch, name))
    whole, cut = ({r.user_id: (r.probability, r.upgraded) for r in upgrade_propensity(spark, d).collect()} for d in (sf001, scratch))
    assert len(whole) > 50 and whole.keys() == cut.keys()
    assert all(cut[u][0] == pytest.approx(p, abs=1e-6) and cut[u][1] == up for u, (p, up) in whole.items())
