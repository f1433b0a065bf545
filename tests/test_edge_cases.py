"""Known answers for unusual inputs: empty tables, late rows, batches in any order."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tallyspark.operators import experiments, profiling, segmentation
from tallyspark.plans import ingest_jobs
from tallyspark.sources import csv_io, store
from tallyspark.sources.tables import SCHEMAS


def test_rand_index_of_one_user_and_of_equal_labels(spark):
    one = segmentation.adjusted_rand(spark.createDataFrame([("x", "y")], "a string, b string")).first()
    assert (one.users, one.ari) == (1, 1.0)
    none = segmentation.adjusted_rand(spark.createDataFrame([], "a string, b string")).first()
    assert (none.users, none.ari) == (0, 1.0)
    same = spark.createDataFrame([(i % 3, -(i % 3)) for i in range(12)], "a int, b int")
    assert segmentation.adjusted_rand(same).first().ari == pytest.approx(1)


def test_power_curve_has_each_effect_once(spark):
    own = 0.01 + 14 * 0.14 / 49  # a grid point, up to rounding
    counts = spark.createDataFrame([("e", 1000, 100)], "experiment_id string, n_control long, conv_control long")
    design = spark.createDataFrame([("e", round(own, 6))], "experiment_id string, mde double")
    effects = sorted(r.mde for r in experiments.power_curve(counts, design).collect())
    assert len(effects) == 50 and min(np.diff(effects)) > 1e-6


def test_csv_keeps_white_space_and_infers_types(spark, scratch):
    table = spark.createDataFrame([(1, " lead"), (2, "trail "), (3, None)], "n int, t string")
    csv_io.write_csv(table, scratch + "/t")
    assert sorted(csv_io.read_csv(spark, scratch + "/t", table.schema).collect()) == sorted(table.collect())
    assert dict(csv_io.read_csv(spark, scratch + "/t").dtypes)["n"] == "int"


def test_null_profile_of_an_empty_table(spark):
    row = profiling.null_profile(spark.createDataFrame([], "a int"), "t").first()
    assert (row.row_count, row.missing, row.missing_pct) == (0, 0, None)


def test_quarantine_keeps_earlier_batches(spark, scratch):
    when = dt.datetime(2024, 5, 1)
    txn = lambda i, eur: (i, 1, when, when.date(), "card_purchase", "settled", 5.0, "XXX", eur, None, None)
    for batch in ([txn(1, None), txn(2, 5.0)], [txn(3, None)]):
        ingest_jobs.merge_ledger(spark.createDataFrame(batch, SCHEMAS["card_txns"]), scratch)
    assert {r.txn_id for r in store.latest(spark, scratch + "/quarantine").collect()} == {1, 3}


def test_plan_changes_may_come_before_signups(spark, scratch):
    when = dt.datetime(2024, 5, 1)
    change = spark.createDataFrame([(1, 7, when, "free", "plus", "app", None)], SCHEMAS["plan_changes"])
    assert ingest_jobs.merge_user_dimension(None, change, scratch).count() == 0
    user = spark.createDataFrame([(7, when, "email", "ios", "25-34", "DE", True, None)], SCHEMAS["app_users"])
    assert ingest_jobs.merge_user_dimension(user, None, scratch).first().current_plan == "plus"


def test_silhouette_scores_every_user(spark):
    draw = np.random.default_rng(1)
    points = np.concatenate([draw.normal(0, 1, (300, 2)), draw.normal(6, 1, (100, 2))])
    users = spark.createDataFrame([(i, int(i >= 300), float(x), float(y)) for i, (x, y) in enumerate(points)],
                                  "user_id long, cluster int, x double, y double")
    sample = users.where("user_id % 4 = 0")
    near = segmentation.silhouette_summary(segmentation.silhouette_values(sample, ["x", "y"], rows=users)).where("cluster is null").first()
    exact = segmentation.silhouette_summary(segmentation.silhouette_values(users, ["x", "y"])).where("cluster is null").first()
    assert near.users == 400 and near.mean_s == pytest.approx(exact.mean_s, abs=0.03)


class State:
    """Stands in for a stream's state of one key."""
    exists, get, hasTimedOut = False, None, False

    def __init__(self, watermark_ms):
        self.watermark_ms = watermark_ms

    def getCurrentWatermarkMs(self):
        return self.watermark_ms

    def update(self, value):
        self.exists, self.get = True, value

    def setTimeoutTimestamp(self, at):
        pass
