"""Loading of CSV files about which nothing is known but their place.

Column names come from the header. A column gets the first type of ``TYPES`` that fits every one of
its values, in all rows of all files, so no sample can mislead it and no later row fails to load.
All columns are tested in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_DATE = r"\d{4}-\d{2}-\d{2}"
# Type name, form of its values, and the Spark type that holds them. Their order is that of the tests.
TYPES = [
    ("bigint", r"^[+-]?\d+$", "bigint"),
    ("double", r"^([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity)$", "double"),
    ("boolean", r"^(?i:true|false)$", "boolean"),
    ("date", f"^{_DATE}$", "date"),
    ("timestamp", rf"^{_DATE}([ T]\d{{2}}:\d{{2}}(:\d{{2}}(\.\d{{1,6}})?)?)?$", "timestamp_ntz"),
]
_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _options(io):
    """Quotes are doubled inside quotes; white space and newlines belong to the values."""
    return (io.option("header", "true").option("quote", '"').option("escape", '"').option("lineSep", "\n").option("nullValue", "")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))


def export_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write ``df`` as CSV with a header. Null is written as an empty field.

    Values may hold newlines, so a reader can't split a file; ``rows_per_file`` bounds what one
    task has to read.
    """
    (_options(df.write).option("emptyValue", "").option("timestampNTZFormat", _MICROSECONDS).option("maxRecordsPerFile", rows_per_file).csv(path))


def _column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def infer_types(raw: DataFrame) -> list[dict]:
    """Per column of text columns: column_name, position (from 1), type, row_count and missing."""
    tests = []
    for i, name in enumerate(raw.columns):
        value = F.when(_column(name) != "", _column(name))
        tests.append(F.count(value).alias(f"filled_{i}"))
        tests += [F.bool_and(F.when(value.isNotNull(), value.rlike(form) & value.try_cast(kind).isNotNull())).alias(f"{name_}_{i}") for name_, form, kind in TYPES]
    found = raw.agg(F.count("*").alias("rows"), *tests).first()
    return [{"column_name": name, "position": i + 1, "type": next((t for t, _, _ in TYPES if found[f"{t}_{i}"]), "string"),
             "row_count": found["rows"], "missing": found["rows"] - found[f"filled_{i}"]} for i, name in enumerate(raw.columns)]


def load_csv(spark: SparkSession, path: str) -> tuple[DataFrame, list[dict]]:
    """The typed table in the CSV files below ``path``, and what was found in it (see ``infer_types``).

    An empty field is null. Text keeps white space, quotes, newlines and Unicode.
    """
    raw = _options(spark.read).option("multiLine", "true").option("mode", "FAILFAST").csv(path)
    found = infer_types(raw)
    spark_type = {t: kind for t, _, kind in TYPES}
    return raw.select(*(_column(c["column_name"]).cast(spark_type.get(c["type"], "string")).alias(c["column_name"]) for c in found)), found
