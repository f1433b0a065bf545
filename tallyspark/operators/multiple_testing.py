"""Multiple-testing corrections over families of tests.

A family is the set of rows sharing the ``family`` columns (for example one
experiment's segment tests). Families are small (tens of tests), so each correction is
a window partitioned by family; ``order`` columns break ties between equal p-values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ranked(tests: DataFrame, family: list[str], p: str, order: list[str]) -> tuple[DataFrame, Window]:
    fam = Window.partitionBy(*family)
    asc = fam.orderBy(F.col(p).asc(), *[F.col(c).asc_nulls_first() for c in order])
    out = (tests.withColumn("rank", F.row_number().over(asc))
                .withColumn("_m", F.count(F.lit(1)).over(fam)))
    return out, fam


def bonferroni(tests: DataFrame, family: list[str], p: str = "p_value", alpha: float = 0.05) -> DataFrame:
    """adjusted = min(1, p*m); reject when p*m <= alpha."""
    fam = Window.partitionBy(*family)
    m = F.count(F.lit(1)).over(fam)
    return (tests.withColumn("_pm", F.col(p) * m)
            .withColumn("adjusted", F.least(F.lit(1.0), F.col("_pm")))
            .withColumn("reject", F.col("_pm") <= alpha).drop("_pm"))


def holm(tests: DataFrame, family: list[str], p: str = "p_value", order: list[str] | None = None,
         alpha: float = 0.05) -> DataFrame:
    """Holm step-down: reject rank r while every rank s <= r has p_s <= alpha/(m - s + 1)."""
    out, fam = _ranked(tests, family, p, order or [])
    passes = F.col(p) <= F.lit(alpha) / (F.col("_m") - F.col("rank") + 1)
    running = fam.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (out.withColumn("_ok", passes)
               .withColumn("reject", F.bool_and("_ok").over(running))
               .drop("_ok", "_m"))


def benjamini_hochberg(tests: DataFrame, family: list[str], p: str = "p_value",
                       order: list[str] | None = None, alpha: float = 0.05) -> DataFrame:
    """Reject every rank up to the largest rank r with p_r <= alpha*r/m."""
    out, fam = _ranked(tests, family, p, order or [])
    hit = F.when(F.col(p) <= F.lit(alpha) * F.col("rank") / F.col("_m"), F.col("rank"))
    return (out.withColumn("_last", F.max(hit).over(fam))
               .withColumn("reject", F.coalesce(F.col("rank") <= F.col("_last"), F.lit(False)))
               .drop("_last", "_m"))


def bh_qvalues(tests: DataFrame, family: list[str], p: str = "p_value",
               order: list[str] | None = None) -> DataFrame:
    """q at rank r = min over s >= r of p_s*m/s, clipped to [0, 1]."""
    out, fam = _ranked(tests, family, p, order or [])
    suffix = fam.orderBy(F.col("rank").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    raw = F.col(p) * F.col("_m") / F.col("rank")
    return (out.withColumn("q_value", F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.min(raw).over(suffix))))
               .drop("_m"))
