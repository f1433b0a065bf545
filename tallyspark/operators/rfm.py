"""Recency, frequency and monetary (RFM) scoring of card customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import stats as S
from tallyspark.operators.quantiles import exact_percentiles

CUTS = [0.25, 0.5, 0.75]


def rfm_scores(ledger: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Quartile scores (4 best) per customer from settled card purchases.

    Cut points are exact interpolated quartiles over customers; a value equal to a cut
    point takes the lower score.
    """
    buys = ledger.where((F.col("status") == "settled") & (F.col("txn_type") == "card_purchase"))
    end = F.lit(as_of).cast("timestamp_ntz")
    per_user = buys.groupBy("user_id").agg(
        (F.timestamp_diff("MICROSECOND", F.max("txn_ts"), end) / 8.64e10).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"), F.sum("amount_eur_final").alias("monetary"))
    long = per_user.select(F.inline(F.array(
        F.struct(F.lit("recency_days").alias("metric"), F.col("recency_days").cast("double").alias("v")),
        F.struct(F.lit("frequency").alias("metric"), F.col("frequency").cast("double").alias("v")),
        F.struct(F.lit("monetary").alias("metric"), F.col("monetary").cast("double").alias("v")))))
    # Nine cut points (three metrics x three quartiles), read once as literals.
    c = {(r["metric"], r["prob"]): r["quantile"]
         for r in exact_percentiles(long, ["metric"], "v", CUTS).collect()}
    for m in ("recency_days", "frequency", "monetary"):
        for q in CUTS:
            c.setdefault((m, q), None)
    c = {key: F.lit(v).cast("double") for key, v in c.items()}

    def higher_better(m: str) -> F.Column:
        v = F.col(m)
        return (F.when(v <= c[(m, 0.25)], 1).when(v <= c[(m, 0.5)], 2)
                .when(v <= c[(m, 0.75)], 3).otherwise(4))
    rec = F.col("recency_days")
    r = (F.when(rec < c[("recency_days", 0.25)], 4).when(rec < c[("recency_days", 0.5)], 3)
         .when(rec < c[("recency_days", 0.75)], 2).otherwise(1))
    out = per_user.select("user_id", "recency_days", "frequency", "monetary", r.cast("int").alias("r"),
                          higher_better("frequency").cast("int").alias("f"),
                          higher_better("monetary").cast("int").alias("m"))
    total = F.col("r") + F.col("f") + F.col("m")
    seg = (F.when(total >= 10, "champions").when(total >= 7, "loyal").when(total >= 5, "at_risk")
           .otherwise("lost"))
    return out.withColumn("rfm", total.cast("int")).withColumn("segment", seg)


def rfm_summary(scores: DataFrame) -> DataFrame:
    return scores.agg(F.count(F.lit(1)).alias("customers"), F.count_distinct("segment").alias("segments"),
                      S.round_half_even(F.avg("rfm"), 2).alias("mean_score"))
