"""Restartable ingestion of the raw event log.

The log is read as a file stream with a fixed schema. Each micro-batch is validated: bad
rows go to a quarantine table with a reason, good rows are reduced to one row per
event_id and written as that batch's slice. A checkpoint records which files each batch
read, and a batch that is replayed after a failure overwrites its own slice, so a restart
never loses or doubles a row. The clean table is the slices merged per event_id (the
copy received first), partitioned by event date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.cleaning import clean_label
from tallyspark.operators.events import first_deliveries
from tallyspark.sources.tables import SCHEMAS

CLEAN_COLUMNS = ["event_id", "user_id", "event_name", "event_ts", "received_ts", "event_date", "platform",
                 "app_version", "value_eur"]
EARLIEST_VALID = "2024-01-01"


def stream_files(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream of Parquet files at ``path`` (a folder, or one file of a folder)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def rejection_reason(earliest: str = EARLIEST_VALID):
    """Why a raw event row is rejected, or null for a valid row."""
    ts, rec = F.col("event_ts"), F.col("received_ts")
    return (F.when(F.col("user_id").isNull(), "missing user_id")
            .when(ts > rec + F.expr("INTERVAL 1 DAY"), "event time after receipt")
            .when(ts < F.lit(earliest).cast("timestamp_ntz"), "event time before log start"))


def clean_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, one per event_id with canonical names; quarantined rows with reason)."""
    tagged = batch.withColumn("reason", rejection_reason())
    bad = tagged.where(F.col("reason").isNotNull())
    good = tagged.where(F.col("reason").isNull()).drop("reason").withColumn("event_name", clean_label("event_name"))
    keep = [c for c in SCHEMAS["app_events"].names if c not in ("event_id", "props")]
    good = first_deliveries(good, keep=keep).withColumn("event_date", F.to_date("event_ts"))
    return good.select(*CLEAN_COLUMNS), bad


def merge_slices(spark: SparkSession, slices_path: str) -> DataFrame:
    """All batch slices reduced to one row per event_id (earliest receipt)."""
    from pyspark.sql import types as T
    schema = T.StructType([f for f in SCHEMAS["app_events"].fields if f.name != "props"]
                          + [T.StructField("event_date", T.DateType())])
    rows = spark.read.schema(schema).parquet(slices_path)
    keep = [c for c in CLEAN_COLUMNS if c != "event_id"]
    return first_deliveries(rows, keep=keep).select(*CLEAN_COLUMNS)


def ingest_events(spark: SparkSession, source: str, target: str, max_files: int | None = None) -> DataFrame:
    """Run (or resume) the event ingestion from ``source`` into ``target``.

    ``target`` holds ``_checkpoint``, ``_slices`` (per batch), ``quarantine`` (per batch)
    and ``clean`` (the merged table, partitioned by event_date). Returns the clean table.
    """
    stream = stream_files(spark, source, SCHEMAS["app_events"], max_files)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        good, bad = clean_batch(batch)
        good.write.mode("overwrite").parquet(f"{target}/_slices/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{target}/quarantine/batch={batch_id}")

    query = (stream.writeStream.foreachBatch(per_batch)
             .option("checkpointLocation", f"{target}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    clean = merge_slices(spark, f"{target}/_slices")
    # Rows arrive hash-partitioned by event_id; rebalancing on event_date gives each date
    # few files, and adaptive execution splits a date that is too large for one task.
    clean.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date") \
         .parquet(f"{target}/clean")
    return spark.read.parquet(f"{target}/clean").select(*CLEAN_COLUMNS)
