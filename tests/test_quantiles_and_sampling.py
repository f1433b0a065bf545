"""Exact distributed percentiles, hash draws and stratified sampling against NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tallyspark.operators.quantiles import exact_percentiles
from tallyspark.operators.segmentation import stratified_sample


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g, n in (("hot", 3000), ("small", 5), ("one", 1), (None, 40)):
        vals = rng.gamma(2.0, 3.0, n).round(2)  # rounded so that ties occur
        rows += [(g, float(v)) for v in vals]
    rows += [("hot", None), ("hot", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {(r.g, r.prob): r.quantile for r in exact_percentiles(df, ["g"], "v", [0.25, 0.5, 0.75], 6).collect()}
    for g in ("hot", "small", "one", None):
        vals = np.array([v for k, v in rows if k == g and v is not None and not np.isnan(v)])
        for q in (0.25, 0.5, 0.75):
            assert got[(g, q)] == pytest.approx(float(np.percentile(vals, q * 100)), abs=1e-9)


def test_percentiles_stable_over_shuffled_input(spark):
    # Input that comes out of an aggregation, large enough that the range partitioner
    # samples it: every run must give Spark's own exact percentile.
    base = spark.range(240000).select((F.col("id") % 60000).alias("u"),
                                      (F.col("id") % 3).cast("string").alias("g"),
                                      F.pmod(F.hash("id"), F.lit(100003)).cast("double").alias("x"))
    df = base.groupBy("u", "g").agg(F.sum("x").alias("v"))
    want = {r.g: r.q for r in df.groupBy("g").agg(F.percentile("v", [0.25, 0.5, 0.75]).alias("q")).collect()}
    for _ in range(3):
        got = exact_percentiles(df, ["g"], "v", [0.25, 0.5, 0.75], 16).collect()
        assert len(got) == 9
        for r in got:
            assert r.quantile == pytest.approx(want[r.g][[0.25, 0.5, 0.75].index(r.prob)], abs=1e-9)


def test_percentiles_of_customer_totals(spark, data_root):
    # Per-customer purchase totals from the larger sample: repeated runs must agree with
    # each other and with Spark's own exact percentile.
    import os
    from tallyspark.operators.ledger import clean_ledger
    from tallyspark.sources.tables import Tables
    ledger, _ = clean_ledger(Tables(spark, os.path.join(data_root, "sf0.1")).card_txns)
    per_user = ledger.groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias("frequency"),
                                             F.sum("amount_eur_final").cast("double").alias("monetary"))
    long = per_user.select(F.inline(F.array(
        F.struct(F.lit("frequency").alias("metric"), F.col("frequency").alias("v")),
        F.struct(F.lit("monetary").alias("metric"), F.col("monetary").alias("v")))))
    probs = [0.25, 0.5, 0.75]
    want = {r.metric: r.q for r in long.groupBy("metric").agg(F.percentile("v", probs).alias("q")).collect()}
    for _ in range(3):
        got = exact_percentiles(long, ["metric"], "v", probs).collect()
        assert len(got) == 6
        for r in got:
            assert r.quantile == pytest.approx(want[r.metric][probs.index(r.prob)], abs=1e-9)


def test_global_percentiles_without_keys(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 4, 8]], "v double")
    got = {r.prob: r.quantile for r in exact_percentiles(df, [], "v", [0.5]).collect()}
    assert got[0.5] == 3.0


def test_stratified_sample_counts(spark):
    sizes = {0: 6000, 1: 3000, 2: 900, 3: 3}
    rows = [(i * 10 + c, c) for c, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "user_id long, cluster int")
    out = stratified_sample(df, 1000)
    counts = {r.cluster: r["count"] for r in out.groupBy("cluster").count().collect()}
    total = sum(sizes.values())
    assert counts == {c: max(1, (1000 * n) // total) for c, n in sizes.items()}
    assert out.select("user_id").distinct().count() == out.count()
    small = stratified_sample(df.limit(50), 1000)
    assert small.count() == 50
