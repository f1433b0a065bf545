"""Comparison of printed account statements with the ledger they were made from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.ledger import with_euro_amounts

_MONEY = "decimal(38,6)"


def printed_amount(text: Column) -> Column:
    """The number in an amount as printed: '1.234,56', '1,234.56', '-12 €', 'EUR 5'. Null if there is none.

    The last point or comma is the decimal mark, earlier ones group digits.
    """
    bare = F.regexp_replace(text, r"(?U)\s|€|EUR", "")
    number = F.concat(F.regexp_replace(F.regexp_extract(bare, r"^(.*)[.,]", 1), "[.,]", ""), F.lit("."), F.regexp_extract(bare, r"([^.,]*)$", 1))
    plain = F.when(bare.rlike("[.,]"), number).otherwise(bare)
    return F.when(plain.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), plain.try_cast(_MONEY))


def reconcile(lines: DataFrame, txns: DataFrame) -> DataFrame:
    """One row per user and month that has statement lines or booked ledger rows.

    Repeated lines and transactions count once. Amounts that can't be read or have no euro value
    are counted and add nothing. Sums are exact; the amounts are rounded to cents at the end.
    """
    zero = F.lit(0).cast(_MONEY)
    amount = printed_amount(F.col("amount_text"))
    printed = lines.dropDuplicates(["user_id", "statement_month", "line_no"]).groupBy("user_id", F.trunc("statement_month", "month").alias("month")).agg(
        F.count("*").alias("statement_lines"), F.count_if(amount.isNull()).alias("unreadable_lines"), F.sum(F.coalesce(amount, zero)).alias("printed"))
    booked = txns.where(F.col("booking_date").isNotNull()).select("txn_id", "user_id", "booking_date", "txn_type", "currency", "amount", "amount_eur")
    euros = F.col("amount_eur_final").cast(_MONEY)
    ledger = with_euro_amounts(booked.dropDuplicates(["txn_id"])).groupBy("user_id", F.trunc("booking_date", "month").alias("month")).agg(
        F.count("*").alias("ledger_txns"), F.count_if(euros.isNull()).alias("unpriced_txns"), F.sum(F.coalesce(euros, zero)).alias("booked"))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    cents = lambda c: F.round(c, 2).cast("double")
    printed_sum, booked_sum = F.coalesce("printed", zero), F.coalesce("booked", zero)
    difference = F.round(printed_sum - booked_sum, 2)
    status = (F.when(F.col("statement_lines").isNull(), "missing_statement").when(F.col("ledger_txns").isNull(), "missing_ledger")
              .when(difference == 0, "balanced").otherwise("different"))
    return printed.join(ledger, ["user_id", "month"], "full").select(
        "user_id", "month", count("statement_lines"), count("unreadable_lines"), cents(printed_sum).alias("statement_eur"), count("ledger_txns"),
        count("unpriced_txns"), cents(booked_sum).alias("ledger_eur"), difference.cast("double").alias("difference_eur"), status.alias("status"))
