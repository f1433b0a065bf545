"""Ledger cleaning: one row per transaction with a euro amount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.cleaning import strip_ws

REVENUE_TYPES = ["fx_fee", "atm_fee", "plan_fee"]
LEDGER_COLUMNS = ["txn_id", "user_id", "txn_ts", "booking_date", "txn_type", "status", "currency",
                  "amount_eur_final", "is_revenue"]


def with_euro_amounts(txns: DataFrame) -> DataFrame:
    """Cleaned currency and the final euro amount: amount_eur when known, else the amount
    itself for euro rows, else null."""
    cur = F.upper(strip_ws("currency"))
    final = F.coalesce(F.col("amount_eur"), F.when(cur == "EUR", F.col("amount")))
    return txns.withColumn("currency", cur).withColumn("amount_eur_final", final) \
               .withColumn("is_revenue", F.col("txn_type").isin(REVENUE_TYPES))


def clean_ledger(txns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ledger, quarantine): one row per txn_id with a euro amount, and rows without one.

    Copies of a txn_id are identical, so any copy may stand for the transaction.
    """
    rows = with_euro_amounts(txns.dropDuplicates(["txn_id"]))
    good = rows.where(F.col("amount_eur_final").isNotNull()).select(*LEDGER_COLUMNS)
    bad = rows.where(F.col("amount_eur_final").isNull()).withColumn("reason", F.lit("no euro amount"))
    return good, bad
