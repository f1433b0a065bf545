"""Jobs over the card ledger: merchants, and printed statements against what was booked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import merchants, reconciliation
from tallyspark.sources.tables import Tables


def merchant_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchants.merchant_spend(Tables(spark, data_dir).card_txns)


def statement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reconciliation.reconcile(t.statement_lines, t.card_txns)
