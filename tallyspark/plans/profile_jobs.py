"""Data-quality and reporting jobs: category cleaning, missing values, value shares,
feature summaries, RFM scores, CSV export and report publishing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import profiling as PR
from tallyspark.operators import rfm as RF
from tallyspark.operators.ledger import clean_ledger
from tallyspark.operators.segmentation import FEATURES
from tallyspark.session import scratch_path
from tallyspark.sources.csv_io import read_csv, write_csv
from tallyspark.sources.reports import publish_report
from tallyspark.sources.tables import Tables

USER_DIMENSIONS = ["channel", "device", "age_group"]


def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.normalize_categories(Tables(spark, data_dir).app_users, USER_DIMENSIONS + ["country"])


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    parts = [PR.null_profile(getattr(t, name), name) for name in ("app_users", "app_events", "card_txns")]
    return reduce(lambda a, b: a.unionByName(b), parts)


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.value_distribution(Tables(spark, data_dir).app_users, USER_DIMENSIONS)


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    from tallyspark.plans.segment_jobs import user_features
    return PR.describe_features(user_features(spark, data_dir), FEATURES + ["monthly_revenue"])


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger, _ = clean_ledger(Tables(spark, data_dir).card_txns)
    return RF.rfm_scores(ledger)


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return RF.rfm_summary(rfm_scores(spark, data_dir))


def export_import_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """RFM scores written as CSV with a header and read back with their schema."""
    scores = rfm_scores(spark, data_dir)
    target = path or scratch_path(spark, "rfm_scores_csv")
    write_csv(scores, target)
    return read_csv(spark, target, scores.schema)


def report_publish(spark: SparkSession, data_dir: str, base_path: str | None = None,
                   title: str = "Product analytics report", author: str = "analytics") -> DataFrame:
    """Funnel step table, experiment readout and RFM scores published with a manifest."""
    from tallyspark.operators import experiments as E
    from tallyspark.plans import funnel_jobs
    from tallyspark.plans.experiment_jobs import units
    tables = {
        "funnel": funnel_jobs.onboarding_funnel_metrics(spark, data_dir),
        "experiments": E.readout(units(spark, data_dir, ("converted",)), Tables(spark, data_dir).experiments),
        "customer_rfm": rfm_scores(spark, data_dir),
    }
    return publish_report(tables, base_path or scratch_path(spark, "report"), title, author)
