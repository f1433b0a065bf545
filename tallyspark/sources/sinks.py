"""Writers for result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyspark.session import scratch_path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table read back."""
    if partition_by:
        # Gather each partition value into few tasks (adaptive execution splits a value
        # too large for one), so a partition folder holds few files, not one per task.
        df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def publish(df: DataFrame, name: str, output_path: str | None = None) -> DataFrame:
    """Write a job's result table to ``output_path`` (or a fresh folder in the cluster's
    shared checkpoint area) and return it as written."""
    path = output_path or scratch_path(df.sparkSession, name)
    return write_table(df, path)
