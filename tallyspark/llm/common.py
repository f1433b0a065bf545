"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.session import scratch_path

WHITE_SPACE = b" \t\n\x0b\x0c\r"
_SPACE = re.compile(b"[" + WHITE_SPACE + b"]")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the folder that ``spark.checkpoint.dir`` names and read
    it back. It is then computed once, survives lost executors, and Spark knows its size."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


TEXTS_PER_BATCH = 1_000


def store_in_small_batches(df: DataFrame, name: str) -> DataFrame:
    """``store`` for a ``df`` whose Python functions take texts or other long values.

    Spark sends up to 10,000 rows to Python at once. Of long rows these are tens of megabytes,
    which the executor and its Python worker both hold, in several copies. Here they are 1,000.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = conf.get(setting)
    if 0 < int(before) <= TEXTS_PER_BATCH:
        return store(df, name)
    conf.set(setting, str(TEXTS_PER_BATCH))
    try:
        return store(df, name)
    finally:
        conf.set(setting, before)


def utf8(text: str | Column) -> Column:
    """The text's UTF-8 bytes, empty for null. Python tasks split and hash bytes directly."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def split_words(text: bytes, size: int = 1_000_000) -> Iterator[list[bytes]]:
    """The text's words between ASCII white space, those of about ``size`` bytes at a time."""
    start = 0
    while len(text) - start > size and (space := _SPACE.search(text, start + size)):
        yield text[start:space.start()].split()
        start = space.end()
    yield (text[start:] if start else text).split()


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_up_to(df: DataFrame, rows: int) -> DataFrame:
    """``df`` (stored, of narrow rows) with a broadcast hint if it has at most ``rows`` rows.
    Larger tables are left to a shuffled join."""
    return F.broadcast(df) if df.count() <= rows else df


ROWS_TO_BROADCAST = 300_000  # of an id and a hash


def row_hash(docs: DataFrame) -> Column:
    """64 bits that tell rows of documents apart by id and text."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def keep_rows(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``docs``, with all its columns, without the rows that no verdict keeps.

    ``verdicts`` has doc_id, row_hash and kept for every row. Of rows with the same id and text
    as many stay as were kept, or one if the verdicts kept a part of them.
    """
    by_key = verdicts.groupBy("doc_id", "row_hash").agg(F.count_if("kept").alias("stay"), F.count("*").alias("n"))
    changed = store(by_key.where("stay < n").select(F.col("doc_id").alias("_id"), F.col("row_hash").alias("_hash"), "stay"), "changed-rows")
    same = lambda rows: docs["doc_id"].eqNullSafe(rows["_id"]) & (row_hash(docs) == rows["_hash"])
    left = docs.join(broadcast_up_to(changed, ROWS_TO_BROADCAST), same(changed), "left_anti")
    partly = changed.where("stay > 0").drop("stay")
    if partly.isEmpty():
        return left
    one = docs.join(broadcast_up_to(partly, ROWS_TO_BROADCAST), same(partly), "left_semi")
    return left.unionByName(one.dropDuplicates(["doc_id", "text"]))
