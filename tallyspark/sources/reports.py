"""Publishing a report: one dataset per named result table plus a manifest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish_report(tables: dict[str, DataFrame], base_path: str, title: str, author: str,
                   fmt: str = "parquet") -> DataFrame:
    """Write every table under ``base_path/<name>`` and a manifest under ``base_path/_manifest``.

    The manifest has one row per table (its row count) and a 'total' row, with the
    table count, title and author on every row. Returns the manifest as written.
    """
    if not tables:
        raise ValueError("a report needs at least one table")
    counts = []
    for name, df in tables.items():
        df.write.mode("overwrite").format(fmt).save(f"{base_path}/{name}")
        written = df.sparkSession.read.format(fmt).schema(df.schema).load(f"{base_path}/{name}")
        counts.append(written.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
                      .select(F.lit(name).alias("name"), "row_count"))
    per_table = reduce(lambda a, b: a.unionByName(b), counts)
    manifest = per_table.unionByName(per_table.agg(F.lit("total").alias("name"),
                                                   F.sum("row_count").cast("long").alias("row_count")))
    manifest = manifest.select("name", "row_count", F.lit(len(tables)).cast("long").alias("table_count"),
                               F.lit(title).alias("title"), F.lit(author).alias("author"))
    first = next(iter(tables.values()))
    manifest.write.mode("overwrite").parquet(f"{base_path}/_manifest")
    return first.sparkSession.read.schema(manifest.schema).parquet(f"{base_path}/_manifest")
