"""Spending per merchant, whatever way a merchant's name was typed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.ledger import with_euro_amounts


def composed(text: Column) -> Column:
    """``text`` in Unicode form NFC, by Spark's own copy of ICU. ASCII text is left as it is."""
    nfc = F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), F.coalesce(text, F.lit("")), F.lit(False))
    return F.when(text.rlike(r"[^\x00-\x7F]"), nfc).otherwise(text)


def merchant_key(name: Column) -> Column:
    """One spelling per merchant: NFC, lower case, single spaces, none at the ends; null if nothing is left."""
    spaced = F.regexp_replace(composed(F.lower(name)), r"(?U)\s+", " ")
    return F.nullif(F.regexp_replace(spaced, "^ | $", ""), F.lit(""))


def merchant_spend(txns: DataFrame) -> DataFrame:
    """Purchases, customers, returning customers and spend per merchant and month.

    Counts settled card purchases with a euro amount, once each. A returning customer bought from
    the merchant in an earlier month. Rows are first added up per name, user and month, so spellings
    are compared once per such group and a busy merchant's purchases never meet in one task.
    """
    bought = txns.where((F.col("txn_type") == "card_purchase") & (F.col("status") == "settled")).select(
        "txn_id", "user_id", "txn_ts", "txn_type", "currency", "amount", "amount_eur", "merchant_name")
    rows = with_euro_amounts(bought.dropDuplicates(["txn_id"])).where(F.col("amount_eur_final").isNotNull())
    sums = lambda n, eur: (F.sum(n).alias("purchases"), F.sum(eur).alias("spend_eur"))
    by_name = rows.groupBy("merchant_name", "user_id", F.trunc("txn_ts", "month").alias("month")).agg(*sums(F.lit(1), "amount_eur_final"))
    by_user = by_name.groupBy(merchant_key(F.col("merchant_name")).alias("merchant"), "user_id", "month").agg(*sums("purchases", "spend_eur"))
    first = F.min("month").over(Window.partitionBy("merchant", "user_id"))
    return by_user.withColumn("back", F.col("month") > first).groupBy("merchant", "month").agg(
        F.sum("purchases").alias("purchases"), F.count("*").alias("customers"), F.count_if("back").alias("returning_customers"),
        F.sum("spend_eur").alias("spend_eur"))
