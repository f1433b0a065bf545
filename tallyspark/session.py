"""Spark session helpers shared by every job in the package."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (coalescing and skew-join
# splitting of hot user keys), UTC so that date arithmetic on timestamps is stable,
# no web UI, and removal of checkpoint files once nothing references them (iterative
# jobs checkpoint per-user tables in the shared folder on every run).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tallyspark") -> SparkSession:
    """Create (or reuse) a session configured for the analytics jobs."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the whole cluster, as named in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and stream checkpoints below it, so executor
    loss never loses them. The setting is read from the session; a local folder is
    chosen only when the session has none (tests on one machine).
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = os.path.join(os.getcwd(), "spark-checkpoints")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/tallyspark/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Used before iterative work (k-means restarts, resampling) so a lost executor
    recomputes from the checkpoint and not from the raw tables.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
