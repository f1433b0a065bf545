"""Exact percentiles with linear interpolation, without gathering a group in one task.

Spark's ``percentile`` aggregate merges a value-count map per group into a single task,
which fails once one group (a busy channel, or the whole table for a global quantile)
holds a large share of all rows. Here equal values are counted first, next to the data, and the
counts are range-partitioned by (group, value). So neither a hot group nor a value that most rows
share lands in one task. Each partition adds up its slice, a small table of slice totals
turns local ranks into group ranks, and only the values at the wanted ranks are kept.

The range partitioner's bounds come from a sample whose rows depend on the input's
order, so two evaluations of the same partitioning may cut differently. The ranked
slices are therefore checkpointed once in the shared folder, and both the slice totals
and the picked rows read that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import cut_lineage


def exact_percentiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                      partitions: int | None = None) -> DataFrame:
    """Percentiles of ``value`` per ``keys`` group, interpolated at position q*(n-1).

    Nulls and NaN are ignored. Returns ``keys + [prob, n, quantile]``, one row per group
    and probability.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    out_keys = keys
    # Keys travel as one struct so that null group values join like any other value.
    vals = (df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
              .select(F.struct(*[F.col(k) for k in out_keys] or [F.lit(0).alias("_all")]).alias("_k"),
                      F.col(value).cast("double").alias("_v")))
    keys = ["_k"]
    counted = vals.groupBy(*keys, "_v").agg(F.count("*").alias("_times"))
    ranged = counted.repartitionByRange(n_parts, *keys, "_v").withColumn("_pid", F.spark_partition_id())
    so_far = Window.partitionBy("_pid", *keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    local = cut_lineage(ranged.withColumn("_end", F.sum("_times").over(so_far)))

    # Rows of each group in each partition; slices are ordered by partition id because the range
    # partitioner orders by (keys, value).
    slices = local.groupBy("_pid", *keys).agg(F.max("_end").alias("_cnt"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("_pid", *keys, F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
                           F.sum("_cnt").over(Window.partitionBy(*keys)).alias("_n"))

    # A value has the ranks after ``_end - _times`` up to ``_end``, from 1 in its group.
    last = F.col("_off") + F.col("_end")
    position = lambda p: F.lit(float(p)) * (F.col("_n") - 1)
    has = lambda rank: (rank.cast("long") + 1 > last - F.col("_times")) & (rank.cast("long") + 1 <= last)
    sides = F.array(*(F.struct(F.lit(float(p)).alias("prob"), has(F.floor(position(p))).alias("low"), has(F.ceil(position(p))).alias("high")) for p in probs))
    picked = (local.join(slices, ["_pid", *keys]).select(*keys, "_v", "_n", F.explode(F.filter(sides, lambda s: s["low"] | s["high"])).alias("s"))
              .groupBy(*keys, "_n", F.col("s.prob").alias("prob"))
              .agg(F.max(F.when(F.col("s.low"), F.col("_v"))).alias("_low"), F.max(F.when(F.col("s.high"), F.col("_v"))).alias("_high")))
    part = F.col("prob") * (F.col("_n") - 1) - F.floor(F.col("prob") * (F.col("_n") - 1))
    return picked.select(*[F.col(f"_k.{k}").alias(k) for k in out_keys], "prob", F.col("_n").alias("n"),
                         (F.col("_low") + part * (F.col("_high") - F.col("_low"))).alias("quantile"))


def wide_percentiles(df: DataFrame, keys: list[str], value: str,
                     named: dict[str, float]) -> DataFrame:
    """``exact_percentiles`` pivoted to one column per name: ``keys + [n] + names``."""
    long = exact_percentiles(df, keys, value, list(named.values()))
    aggs = [F.max(F.when(F.col("prob") == float(p), F.col("quantile"))).alias(name)
            for name, p in named.items()]
    return long.groupBy(*keys).agg(F.max("n").alias("n"), *aggs)
