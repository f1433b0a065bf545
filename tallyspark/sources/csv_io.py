"""CSV round trip for flat result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Quotes are '"' and are escaped by doubling, as spreadsheet tools do. Spark reads an
# empty field back as null, so nulls are written as a marker that cannot occur in
# ordinary text (a NUL character) and empty strings stay empty strings.
NULL_MARKER = "\u0000"


def _options(io):
    return (io.option("header", "true").option("quote", '"').option("escape", '"')
            .option("nullValue", NULL_MARKER)
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").option("emptyValue", '""'))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as header-first CSV files under ``path``."""
    _options(df.write.mode(mode)).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV files with a header. Without a schema, types are inferred in an extra scan.

    Multi-line mode keeps quoted newlines inside a field.
    """
    return (_options(spark.read.schema(schema) if schema else spark.read.option("inferSchema", "true")).option("emptyValue", "").option("multiLine", "true")
            .option("mode", "FAILFAST").csv(path))
