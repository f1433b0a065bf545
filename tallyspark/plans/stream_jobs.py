"""Streaming monitor jobs over the raw tables read as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.session import scratch_path
from tallyspark.sources.tables import table_path
from tallyspark.streaming.monitors import experiment_monitor, funnel_monitor, funnel_windows


def stream_funnel_monitor(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    return funnel_monitor(spark, table_path(data_dir, "app_events"), target or scratch_path(spark, "funnel_stream"))


def stream_funnel_windows(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The onboarding funnel in four-week windows, one for every Monday."""
    return funnel_windows(spark, table_path(data_dir, "app_events"), target or scratch_path(spark, "funnel_windows"))


def stream_experiment_monitor(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    return experiment_monitor(spark, data_dir, target or scratch_path(spark, "experiment_stream"))
