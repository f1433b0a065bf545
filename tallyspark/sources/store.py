"""Versioned Parquet tables with key-based upserts.

A table is a folder of snapshots ``v=00000001``, ``v=00000002``, ...; readers take the
newest complete snapshot. An upsert writes a new snapshot, so a failed or repeated run
never leaves a half-written table behind, and merging the same rows again gives the same
content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def _versions(spark: SparkSession, path: str) -> list[int]:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def latest(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The newest complete snapshot of the table at ``path``, or None."""
    versions = _versions(spark, path)
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{path}/v={versions[-1]:08d}")


def commit(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the next snapshot and return it as read back."""
    versions = _versions(df.sparkSession, path)
    target = f"{path}/v={(versions[-1] + 1 if versions else 1):08d}"
    if partition_by:
        # Gather each partition value into few tasks (adaptive execution splits a value
        # too large for one), so a partition folder holds few files, not one per task.
        df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(target)
    else:
        df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target).select(*df.columns)


def upsert(updates: DataFrame, path: str, key: list[str], partition_by: list[str] | None = None) -> DataFrame:
    """Merge ``updates`` (one row per key) into the table: their rows replace stored rows
    with the same key; other stored rows stay as they are."""
    current = latest(updates.sparkSession, path, updates.schema)
    merged = updates if current is None else \
        current.join(updates.select(*key), key, "left_anti").select(*updates.columns).unionByName(updates)
    return commit(merged, path, partition_by)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))
