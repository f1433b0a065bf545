"""Ingestion jobs: clean event log, euro ledger and the current user dimension.

Each job writes to a target folder (by default a fresh folder under the cluster's
shared checkpoint area) and returns the table as stored. Rerunning a job on the same
input leaves the stored content unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.cleaning import clean_label
from tallyspark.operators.ledger import LEDGER_COLUMNS, clean_ledger
from tallyspark.operators.retention import current_plans
from tallyspark.session import scratch_path
from tallyspark.sources import store
from tallyspark.sources.tables import SCHEMAS, Tables, table_path
from tallyspark.sources.untyped_csv import export_csv, load_csv
from tallyspark.streaming.ingest import ingest_events

DIMENSION_COLUMNS = ["user_id", "signup_ts", "channel", "device", "age_group", "country", "current_plan",
                     "plan_since", "n_plan_changes"]


def event_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    return ingest_events(spark, table_path(data_dir, "app_events"), target or scratch_path(spark, "events"))


def merge_ledger(txns: DataFrame, target: str) -> DataFrame:
    """Validate a batch of ledger rows, quarantine rows without a euro amount and upsert
    the rest into the ledger table on txn_id."""
    good, bad = clean_ledger(txns)
    store.upsert(bad.dropDuplicates(["txn_id"]), f"{target}/quarantine", ["txn_id"])
    return store.upsert(good, f"{target}/ledger", ["txn_id"]).select(*LEDGER_COLUMNS)


def ledger_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    return merge_ledger(Tables(spark, data_dir).card_txns, target or scratch_path(spark, "ledger"))


def merge_user_dimension(users: DataFrame | None, plan_changes: DataFrame | None, target: str) -> DataFrame:
    """Merge a batch of signups and/or plan changes into the user dimension.

    Stored signups and plan history are upserted first; then only the users named in the
    batch are recomputed from them and upserted into the dimension.
    """
    spark = (users if users is not None else plan_changes).sparkSession
    touched = []
    if users is not None:
        store.upsert(users.dropDuplicates(["user_id"]), f"{target}/signups", ["user_id"])
        touched.append(users.select("user_id"))
    if plan_changes is not None:
        store.upsert(plan_changes.dropDuplicates(["change_id"]), f"{target}/plan_history", ["change_id"])
        touched.append(plan_changes.select("user_id"))
    ids = touched[0] if len(touched) == 1 else touched[0].unionByName(touched[1])
    ids = ids.distinct()
    signups = store.latest(spark, f"{target}/signups")
    if signups is None:  # plan changes came first; they wait in the history
        signups = spark.createDataFrame([], SCHEMAS["app_users"])
    history = store.latest(spark, f"{target}/plan_history")
    people = signups.join(ids, "user_id", "left_semi")
    rows = people.select("user_id", "signup_ts", clean_label("channel").alias("channel"),
                         clean_label("device").alias("device"), "age_group", F.upper("country").alias("country"))
    if history is not None:
        plans = current_plans(history.join(ids, "user_id", "left_semi"))
        rows = rows.join(plans, "user_id", "left")
    else:
        rows = rows.select("*", F.lit(None).cast("string").alias("current_plan"),
                           F.lit(None).cast("timestamp_ntz").alias("plan_since"),
                           F.lit(None).cast("long").alias("n_plan_changes"))
    rows = rows.select("user_id", "signup_ts", "channel", "device", "age_group", "country",
                       F.coalesce("current_plan", F.lit("free")).alias("current_plan"), "plan_since",
                       F.coalesce("n_plan_changes", F.lit(0)).cast("long").alias("n_plan_changes"))
    return store.upsert(rows, f"{target}/dimension", ["user_id"]).select(*DIMENSION_COLUMNS)


def user_dimension_upsert(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return merge_user_dimension(t.app_users, t.plan_changes, target or scratch_path(spark, "user_dimension"))


def untyped_csv_load(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = ("app_users", "card_txns", "plan_changes"),
                     target: str | None = None) -> DataFrame:
    """Export tables as CSV, load the files without knowing their columns or types, and store them typed.

    Returns one row per table and column with the type that was found, and how many values are missing.
    """
    target, found = target or scratch_path(spark, "untyped_csv"), []
    for name in tables:
        export_csv(getattr(Tables(spark, data_dir), name), f"{target}/csv/{name}")
        typed, columns = load_csv(spark, f"{target}/csv/{name}")
        typed.write.parquet(f"{target}/typed/{name}")
        found += [(name, c["column_name"], c["position"], c["type"], c["row_count"], c["missing"]) for c in columns]
    return spark.createDataFrame(found, "table_name string, column_name string, position int, type string, row_count long, missing long")
