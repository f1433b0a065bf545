"""Cleaning steps shared by every job that reads the client event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.cleaning import clean_label


def with_clean_names(events: DataFrame) -> DataFrame:
    """Replace ``event_name`` by its canonical form (trim, lower case, spaces to '_')."""
    return events.withColumn("event_name", clean_label("event_name"))


def first_deliveries(events: DataFrame, key: str = "event_id", order: str = "received_ts",
                     keep: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the copy with the smallest ``order`` value.

    Written as a grouped ``min_by`` so that Spark combines copies map-side before the
    shuffle on the (near-unique) key; no window over the whole log is needed.
    """
    cols = keep if keep is not None else [c for c in events.columns if c != key]
    # Rows with one key and order value are copies, so columns can be picked one by one; with
    # fixed-width columns only, this aggregates by hash and sorts nothing.
    return events.groupBy(key).agg(*[F.min_by(c, order).alias(c) for c in cols])


def clean_events(events: DataFrame, names: list[str] | None = None,
                 columns: tuple[str, ...] = ("user_id", "event_name", "event_ts")) -> DataFrame:
    """Events with a user, canonical names, one row per event_id (earliest delivery).

    ``names`` restricts the log to those canonical names before the de-duplication
    shuffle, so only the rows a job needs are moved.
    """
    ev = with_clean_names(events.where(F.col("user_id").isNotNull()))
    if names is not None:
        ev = ev.where(F.col("event_name").isin(list(names)))
    keep = [c for c in columns if c != "event_id"]
    if "received_ts" not in keep:
        ev = ev.select("event_id", "received_ts", *keep)
    return first_deliveries(ev, keep=keep)
