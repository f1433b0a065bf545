"""Segmentation operators on planted clusters and hand-made profiles."""

import numpy as np
import pytest

from tallyspark.operators import segmentation as SG


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(3)
    rows, truth = [], []
    uid = 0
    for c, (centre, n) in enumerate([(0, 60), (10, 80), (20, 100), (30, 70)]):
        pts = rng.normal(centre, 1.0, size=(n, 6))
        for p in pts:
            rows.append((uid, *map(float, p)))
            truth.append((uid, c))
            uid += 1
    z = spark.createDataFrame(rows, "user_id long, " + ", ".join(f"{n} double" for n in SG.Z_NAMES))
    return z, dict(truth), np.array([r[1:] for r in rows])


def test_kmeans_recovers_planted_clusters(spark, planted):
    z, truth, _ = planted
    assigned = SG.assign(SG.fit_kmeans(z, 4, 3), z)
    labels = spark.createDataFrame([(u, truth[u]) for u in truth], "user_id long, a int")
    ari = SG.adjusted_rand(labels.join(assigned.withColumnRenamed("cluster", "b"), "user_id")).first()
    assert ari.ari == pytest.approx(1.0)


def test_select_k_picks_planted_k(spark, planted):
    z, _, _ = planted
    rows = [(k, SG.fit_kmeans(z, k, 2).summary.trainingCost) for k in range(2, 7)]
    sweep = spark.createDataFrame(rows, "k int, inertia double")
    chosen = [r.k for r in SG.select_k(sweep).collect() if r.chosen]
    assert chosen == [4]


def test_silhouette_matches_brute_force(spark, planted):
    z, truth, pts = planted
    lab = np.array([truth[u] for u in sorted(truth)])
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(axis=2))
    s = []
    for i in range(len(pts)):
        own = lab == lab[i]
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    assigned = spark.createDataFrame([(u, c) for u, c in truth.items()], "user_id long, cluster int")
    vals = SG.silhouette_values(assigned.join(z, "user_id"))
    summary = {r.cluster: r for r in SG.silhouette_summary(vals).collect()}
    assert summary[None].mean_s == pytest.approx(float(np.mean(s)), abs=1e-9)
    assert all(summary[c].well_separated for c in range(4))


def test_adjusted_rand_brute_force(spark):
    a = [0, 0, 0, 1, 1, 1, 2, 2, None]
    b = [1, 1, 0, 0, 2, 2, 2, 2, 1]
    df = spark.createDataFrame(list(zip(range(9), a, b)), "user_id long, a int, b int")
    from math import comb
    pairs = [(x, y) for x, y in zip(a, b) if x is not None]
    n = len(pairs)
    cells = {}
    for p in pairs:
        cells[p] = cells.get(p, 0) + 1
    x = sum(comb(v, 2) for v in cells.values())
    ra = sum(comb(sum(1 for p in pairs if p[0] == k), 2) for k in {p[0] for p in pairs})
    rb = sum(comb(sum(1 for p in pairs if p[1] == k), 2) for k in {p[1] for p in pairs})
    exp = ra * rb / comb(n, 2)
    expected = (x - exp) / ((ra + rb) / 2 - exp)
    got = SG.adjusted_rand(df).first()
    assert got.users == n and got.ari == pytest.approx(expected)


def test_naming_and_profiles(spark):
    assigned = spark.createDataFrame([(i, i % 4) for i in range(40)], "user_id long, cluster int")
    rev = {0: 5.0, 1: 10.0, 2: 20.0, 3: 40.0}
    feats = spark.createDataFrame([(i, rev[i % 4], i % 3 == 0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0) for i in range(40)],
                                  "user_id long, monthly_revenue double, is_premium boolean, monthly_tx_count double, "
                                  "avg_tx_value_eur double, savings_balance_eur double, logins_per_week double, "
                                  "p2p_transfers_month double, tenure_days double")
    names = {r.cluster: r.segment for r in SG.name_clusters(assigned, feats).collect()}
    assert names == {3: "Power Users", 2: "Growth Users", 1: "Casual Users", 0: "Dormant Users"}
    seg = assigned.join(SG.name_clusters(assigned, feats).select("cluster", "segment"), "cluster")
    prof = SG.segment_profiles(seg, feats)
    p = {r.segment: r for r in SG.pareto_curve(prof).collect()}
    assert p["Power Users"].position == 1 and p["Power Users"].cum_revenue_pct == pytest.approx(4000 / 75)
    mig = {r.scenario: r for r in SG.migration_scenarios(prof).collect()}
    assert mig["3->2"].monthly_gain == pytest.approx(10 * 0.10 * (20.0 - 10.0))
    assert mig["total"].migrants == pytest.approx(1.0 + 0.5 + 0.5)
    z = {(r.segment, r.feature): r.z for r in SG.centroid_zscores(seg, feats).collect()}
    assert z[("Power Users", "tenure_days")] == 0.0


def test_segment_tables_match_pandas_on_the_fitted_assignment(spark, sf001):
    from tallyspark.plans import segment_jobs as J
    j = J.kmeans_assign(spark, sf001).toPandas().merge(J.user_features(spark, sf001).toPandas(), on="user_id")
    means = j.groupby("cluster")["monthly_revenue"].mean()
    order = sorted(means.index, key=lambda c: (-means[c], c))
    names = ["Power Users", "Growth Users", "Casual Users", "Dormant Users"]
    seg = {c: names[i] for i, c in enumerate(order)}
    assert {r.cluster: r.segment for r in J.name_segments(spark, sf001).collect()} == seg
    j["segment"] = j["cluster"].map(seg)

    profiles = {r.segment: r for r in J.segment_profiles(spark, sf001).collect()}
    total = j["monthly_revenue"].sum()
    for s, g in j.groupby("segment"):
        p = profiles[s]
        assert p.n_users == len(g)
        assert p.avg_rev == pytest.approx(g["monthly_revenue"].mean(), rel=1e-9)
        assert p.revenue_share == pytest.approx(100 * g["monthly_revenue"].sum() / total, rel=1e-9)
        assert p.pct_premium == pytest.approx(g["is_premium"].mean(), rel=1e-9)
        assert p.avg_tenure == pytest.approx(g["tenure_days"].mean(), rel=1e-9)

    z = {(r.segment, r.feature): r.z for r in J.centroid_zscores(spark, sf001).collect()}
    feats = ["monthly_tx_count", "avg_tx_value_eur", "savings_balance_eur", "logins_per_week",
             "p2p_transfers_month", "tenure_days"]
    for f in feats:
        sd, m = j[f].std(ddof=0), j[f].mean()
        for s, g in j.groupby("segment"):
            want = float(np.round((g[f].mean() - m) / sd, 2)) if sd > 0 else 0.0
            assert z[(s, f)] == pytest.approx(want, abs=1e-9)
