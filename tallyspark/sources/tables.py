"""Explicit schemas and readers for the bank app's raw tables.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``. Reading with a fixed
schema keeps types stable across files and lets Spark prune columns and push filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "app_users": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("signup_ts", _TS),
        T.StructField("channel", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("marketing_opt_in", T.BooleanType()),
        T.StructField("referrer_user_id", T.LongType()),
    ]),
    "app_events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_ts", _TS),
        T.StructField("received_ts", _TS),
        T.StructField("platform", T.StringType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("value_eur", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]),
    "experiments": T.StructType([
        T.StructField("experiment_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("start_ts", _TS),
        T.StructField("end_ts", _TS),
        T.StructField("exposure_event", T.StringType()),
        T.StructField("primary_metric", T.StringType()),
        T.StructField("guardrail_metrics", T.ArrayType(T.StringType())),
        T.StructField("mde", T.DoubleType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("power", T.DoubleType()),
        T.StructField("planned_treatment_share", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("hypothesis", T.StringType()),
    ]),
    "assignments": T.StructType([
        T.StructField("exposure_id", T.LongType()),
        T.StructField("experiment_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("arm", T.StringType()),
        T.StructField("exposed_ts", _TS),
        T.StructField("platform", T.StringType()),
    ]),
    "plan_catalog": T.StructType([
        T.StructField("plan", T.StringType()),
        T.StructField("monthly_fee_eur", T.DoubleType()),
        T.StructField("assumed_arpu_eur", T.DoubleType()),
        T.StructField("launched_date", T.DateType()),
    ]),
    "plan_changes": T.StructType([
        T.StructField("change_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("changed_ts", _TS),
        T.StructField("from_plan", T.StringType()),
        T.StructField("to_plan", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("promo_code", T.StringType()),
    ]),
    "card_txns": T.StructType([
        T.StructField("txn_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("txn_ts", _TS),
        T.StructField("booking_date", T.DateType()),
        T.StructField("txn_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("amount_eur", T.DoubleType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("merchant_name", T.StringType()),
    ]),
    "balance_snapshots": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("main_balance_eur", T.DoubleType()),
        T.StructField("savings_balance_eur", T.DoubleType()),
    ]),
    "statement_pages": T.StructType([
        T.StructField("file", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]),
    "statement_rows": T.StructType([
        T.StructField("file", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("table_no", T.IntegerType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]),
    "statement_lines": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("statement_month", T.DateType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("booked_on", T.DateType()),
        T.StructField("details", T.StringType()),
        T.StructField("amount_text", T.StringType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the raw tables of one data folder: ``Tables(spark, d).app_events``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
