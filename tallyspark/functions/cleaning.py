"""Column expressions that clean free-text labels coming from the app and the ledger."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove surrounding white space of any kind (Spark's ``trim`` strips spaces only)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def clean_label(c) -> Column:
    """Canonical form of a category label or event name.

    Surrounding white space removed, lower case, each run of inner white space
    replaced by one underscore: ``' App Store'`` and ``'APP_STORE'`` both give
    ``'app_store'``. Null stays null.
    """
    return F.regexp_replace(F.lower(strip_ws(c)), r"\s+", "_")


def clean_arm(c) -> Column:
    """Experiment arm label: trimmed and lower-cased."""
    return F.lower(strip_ws(c))


def nan_to_null(c) -> Column:
    """Turn a floating NaN into null so averages skip it, as pandas does."""
    col = _col(c)
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)
