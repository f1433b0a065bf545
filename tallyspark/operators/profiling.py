"""Table profiling and reshaping: category cleaning, missing values, value shares,
feature summaries and labelled unions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.operators.quantiles import exact_percentiles


def normalize_categories(df: DataFrame, cols: list[str], key: str = "user_id") -> DataFrame:
    """Lower-case (Unicode) text dimensions; surrounding white space is kept."""
    return df.select(key, *[F.lower(F.col(c).cast("string")).alias(c) for c in cols])


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, Spark type and missing count (null or NaN) per column, in one scan."""
    def missing(f: T.StructField):
        c = F.col(f.name)
        cond = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cond = cond | F.isnan(c)
        return F.count_if(cond).alias(f.name)
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[missing(f) for f in df.schema.fields])
    entries = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("type"),
                                 F.col(f"`{f.name}`").alias("missing")) for f in df.schema.fields])
    return (counts.select(F.col("__rows").alias("row_count"), F.inline(entries))
            .select(F.lit(table_name).alias("table_name"), "column_name", "type", "row_count", "missing",
                    F.try_divide(F.lit(100.0) * F.col("missing"), F.col("row_count")).alias("missing_pct")))


def value_distribution(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count and share of each non-null value; nulls stay in the denominator."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in cols])
    long = df.select(F.inline(pairs))
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return (counts.where(F.col("value").isNotNull())
            .select("column_name", "value", "n", (F.col("n") / total).alias("share")))


def describe_features(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample SD, min, exact quartiles (linear interpolation) and max per feature."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in cols])
    long = df.select(F.inline(pairs)).withColumn("v", F.when(~F.isnan("v"), F.col("v")))
    moments = long.groupBy("feature").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    q = exact_percentiles(long, ["feature"], "v", [0.25, 0.5, 0.75])
    qw = q.groupBy("feature").agg(*[F.max(F.when(F.col("prob") == p, F.col("quantile"))).alias(n)
                                    for n, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75))])
    out = moments.join(qw, "feature", "left")
    return out.select("feature", "count", "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                      "min", "p25", "p50", "p75", "max")


def stack_tables(tables: dict[str, DataFrame], label_col: str = "label") -> DataFrame:
    """Append tables with a column naming each row's source; duplicates are kept."""
    parts = [df.withColumn(label_col, F.lit(name)) for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)
