"""Statement tables, CSV round trip, versioned upserts and the report manifest."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.operators import statements as ST
from tallyspark.sources import store
from tallyspark.sources.csv_io import read_csv, write_csv
from tallyspark.sources.reports import publish_report
from tallyspark.sources.tables import SCHEMAS


@pytest.fixture()
def pages(spark):
    rows = [("a.pdf", 1, "first"), ("a.pdf", 2, ""), ("a.pdf", 3, "  \n "), ("a.pdf", 4, "last"),
            ("b.pdf", 1, None), ("c.pdf", 2, "only page 2")]
    return spark.createDataFrame(rows, SCHEMAS["statement_pages"])


@pytest.fixture()
def rows(spark):
    r = [
        ("a.pdf", 1, 1, 0, ["Date", None, " Amount ", ""]),       # null and empty header cells
        ("a.pdf", 1, 1, 1, ["2024-01-01", "x", "1,50", None]),
        ("a.pdf", 1, 2, 0, ["only", "header"]),                   # header-only table
        ("a.pdf", 2, 1, 0, ["Booking\ndate", "Text"]),             # header with a newline
        ("a.pdf", 2, 1, 1, ["2024-01-02", "y"]),
        ("b.pdf", 1, 1, 0, ["h1", "h2"]), ("b.pdf", 1, 1, 1, ["1", "2"]), ("b.pdf", 1, 1, 2, ["3", "4"]),
        ("b.pdf", 2, 1, 0, ["k1", "k2"]), ("b.pdf", 2, 1, 1, ["5", "6"]), ("b.pdf", 2, 1, 2, ["7", "8"]),
    ]
    return spark.createDataFrame(r, SCHEMAS["statement_rows"])


def test_assemble_text(spark, pages):
    out = {r.file: r for r in ST.assemble_text(pages).collect()}
    assert out["a.pdf"].text == "--- Page 1 ---\nfirst\n\n--- Page 4 ---\nlast"
    assert out["a.pdf"].n_pages == 2
    assert "b.pdf" not in out
    ranged = {r.file: r.text for r in ST.assemble_text(pages, 2, 4).collect()}
    assert ranged["a.pdf"] == "--- Page 4 ---\nlast" and ranged["c.pdf"].startswith("--- Page 2 ---")


def test_promote_headers(spark, rows):
    out = ST.promote_headers(rows).orderBy("file", "table_seq", "row_no").collect()
    a = [r for r in out if r.file == "a.pdf"]
    assert [r.table_seq for r in a] == [1, 2]
    assert a[0].header == ["Date", "Column_1", "Amount", "Column_3"]
    assert a[1].header == ["Booking\ndate", "Text"]
    assert len([r for r in out if r.file == "b.pdf"]) == 4


def test_statement_transactions_picks_first_longest(spark, rows, pages):
    out = ST.statement_transactions(rows, pages).collect()
    b = [r for r in out if r.file == "b.pdf"]
    assert {r.page for r in b} == {1} and len(b) == 2
    a = [r for r in out if r.file == "a.pdf"]
    assert a[0].page == 1 and a[0].header == ["Date", "Col_1", "Amount", "Col_3"] and a[0].n_pages == 4
    two = ST.statement_transactions(rows.where(F.col("page") == 2), pages).where(F.col("file") == "a.pdf").first()
    assert two.header == ["Booking date", "Text"]


def test_statement_catalog(spark, rows, pages):
    out = {r.file: r for r in ST.statement_catalog(pages, rows).collect()}
    assert (out["a.pdf"].n_pages, out["a.pdf"].n_tables, out["a.pdf"].n_body_rows, out["a.pdf"].empty_pages) == (4, 3, 2, 2)
    assert out["c.pdf"].n_tables == 0 and out["b.pdf"].empty_pages == 1


def test_csv_round_trip(spark, scratch):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("x", T.DoubleType()),
                           T.StructField("s", T.StringType()), T.StructField("n", T.IntegerType())])
    # Made-up text with the characters CSV must survive.
    data = [(1, 0.1 + 0.2, 'comma, "quote"', 1), (2, 1e-300, "line\nbreak", None), (3, None, "Zürich ☃", 3),
            (4, -2.5, "", 4), (5, math.pi, None, 5), (5, math.pi, None, 5)]
    df = spark.createDataFrame(data, schema)
    write_csv(df, f"{scratch}/csv")
    back = read_csv(spark, f"{scratch}/csv", schema)
    assert sorted(back.collect(), key=lambda r: (r.id, str(r))) == sorted(df.collect(), key=lambda r: (r.id, str(r)))


def test_versioned_upsert_is_idempotent(spark, scratch):
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    store.upsert(first, f"{scratch}/t", ["k"])
    later = spark.createDataFrame([(2, "B"), (3, "c")], "k long, v string")
    once = sorted(store.upsert(later, f"{scratch}/t", ["k"]).collect())
    twice = sorted(store.upsert(later, f"{scratch}/t", ["k"]).collect())
    assert once == twice == [(1, "a"), (2, "B"), (3, "c")]


def test_report_manifest(spark, scratch):
    t1 = spark.createDataFrame([(1,), (1,), (2,)], "x long")
    t2 = spark.createDataFrame([("a",)], "y string")
    m = {r.name: r for r in publish_report({"one": t1, "two": t2}, f"{scratch}/r", "T", "me").collect()}
    assert m["one"].row_count == 3 and m["two"].row_count == 1 and m["total"].row_count == 4
    assert all(r.table_count == 2 and r.title == "T" and r.author == "me" for r in m.values())
    assert spark.read.parquet(f"{scratch}/r/one").count() == 3
