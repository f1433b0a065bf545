"""Untyped CSV, stored text files, merchants and statement amounts on small made-up rows."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import reconciliation
from tallyspark.operators.merchants import merchant_key, merchant_spend
from tallyspark.sources.file_corpus import catalogue, write_corpus
from tallyspark.sources.tables import SCHEMAS
from tallyspark.sources.untyped_csv import export_csv, infer_types, load_csv


def test_types_are_the_first_that_fit_every_value(spark):
    columns = {"bigint": ["1", "-20", "+3", None, ""], "double": ["1", "2.5", "-1e-7", ".5", "3."], "boolean": ["true", "FALSE", "False", None, None],
               "date": ["2024-02-29", "1999-01-01", "", None, "2024-12-31"], "timestamp": ["2024-02-29", "2024-01-01 10:11", "2024-01-01T10:11:12.123456", None, ""],
               "string": ["1", "2", "3", "4", "5a"], "empty": [None, "", None, "", ""], "no date": ["2024-02-30", "2024-01-01", None, None, None],
               "too large": ["9" * 30, "1", "2", "3", "4"], "padded": [" 1", "2", "3", "4", "5"], "suffix": ["1d", "2f", "3", "4", "5"], "back`tick": ["0", "1", None, None, None]}
    raw = spark.createDataFrame([tuple(v[i] for v in columns.values()) for i in range(5)], ", ".join(f"`{c.replace('`', '``')}` string" for c in columns))
    found = {c["column_name"]: c["type"] for c in infer_types(raw)}
    others = {"empty": "string", "no date": "string", "too large": "double", "padded": "string", "suffix": "string", "back`tick": "bigint"}
    assert found == {c: others.get(c, c) for c in columns}
    assert {c["column_name"]: c["missing"] for c in infer_types(raw)}["bigint"] == 2


def test_csv_round_trip_without_a_schema(spark, scratch):
    schema = "id long, text string, amount double, at timestamp_ntz, day date, flag boolean, nothing string"
    texts = ["a,b", 'say "x"', '"', "two\nlines", "win\r\nlines", " padded ", "\ttab", "Ünï çødé \U0001f600", "back\\slash", "\\", "#no comment", "'", "", None, "a\n\nb,\"", '"quoted"']
    rows = [(i, t, 0.1 + i / 3, datetime(2024, 1, 1, 2, 3, 4, i), date(2024, 1, 1 + i), i % 2 == 0, None) for i, t in enumerate(texts)]
    rows.append((99, None, 1.7976931348623157e308, None, None, None, None))
    made = spark.createDataFrame(rows + rows[:1], schema)
    export_csv(made.repartition(2), f"{scratch}/csv", rows_per_file=5)
    typed, found = load_csv(spark, f"{scratch}/csv")
    assert [(c["column_name"], c["type"]) for c in found] == list(zip(made.columns, ["bigint", "string", "double", "timestamp", "date", "boolean", "string"]))
    assert {c["row_count"] for c in found} == {18} and [c["missing"] for c in found] == [0, 3, 0, 1, 1, 1, 18]
    key = lambda r: tuple((v is not None, str(v)) for v in r)
    assert sorted(map(tuple, typed.collect()), key=key) == sorted([tuple(v or None if isinstance(v, str) else v for v in r) for r in rows + rows[:1]], key=key)


def test_stored_files_and_their_sizes(spark, scratch):
    pages = [("a.pdf", 2, "zwei"), ("a.pdf", 1, "één"), ("A.pdf", 1, "x"), ("a.pdf ", 1, None), ("none.pdf", 1, None), ("none.pdf", 2, None),
             ("gap.pdf", 3, "c"), ("gap.pdf", 1, ""), ("gap.pdf", 2, None), ("x/y%2F?.pdf", 1, "line\n"), ("n" * 400, 1, "long name")]
    write_corpus(spark.createDataFrame(pages, SCHEMAS["statement_pages"]).repartition(3), f"{scratch}/corpus")
    texts = {}
    for name, page, text in sorted(pages, key=lambda p: p[:2]):
        texts.setdefault(name, []).append(text)
    joined = {name: "\n".join(t for t in parts if t is not None).encode() for name, parts in texts.items()}
    assert {r.file: (r.size_bytes, r.page_count) for r in catalogue(spark, f"{scratch}/corpus").collect()} == {n: (len(b), len(texts[n])) for n, b in joined.items()}
    stored = [p.read_bytes() for p in Path(f"{scratch}/corpus/files").rglob("*") if p.is_file()]
    assert sorted(stored) == sorted(joined.values())


def test_merchant_spellings(spark):
    names = ["Café  Noir", " CAFÉ NOIR ", "café noir", "CAFÉ\tNOIR ", "Cafe Noir", "", "  ", None]
    found = spark.createDataFrame([(n,) for n in names], "n string").select(merchant_key(F.col("n"))).collect()
    assert [r[0] for r in found] == ["café noir"] * 4 + ["cafe noir", None, None, None]


def txn(i, user, day, name, eur=10.0, kind="card_purchase", status="settled", currency="EUR", amount=10.0, booked=True):
    return (i, user, datetime(2024, *day), date(2024, *day) if booked else None, kind, status, amount, currency, eur, None, name)


def test_merchant_spend_counts_returning_customers(spark):
    rows = [txn(1, 1, (1, 5), "Shop"), txn(1, 1, (1, 5), "Shop"), txn(2, 1, (1, 9), "SHOP "), txn(3, 1, (3, 1), "shop"), txn(4, 2, (3, 2), "shop", None),
            txn(5, 3, (3, 2), "shop", None, currency="SEK"), txn(6, 1, (3, 3), "shop", status="declined"), txn(7, 1, (3, 3), "shop", kind="refund"),
            txn(8, 5, (2, 1), None), txn(9, 5, (3, 1), " ")]
    found = {(r.merchant, r.month.month): tuple(r)[2:] for r in merchant_spend(spark.createDataFrame(rows, SCHEMAS["card_txns"])).collect()}
    assert found == {("shop", 1): (2, 1, 0, 20.0), ("shop", 3): (2, 2, 1, 20.0), (None, 2): (1, 1, 0, 10.0), (None, 3): (1, 1, 1, 10.0)}


@pytest.mark.parametrize("text, value", [
    ("1.234,56", "1234.56"), ("1,234.56", "1234.56"), ("€ 12,5", "12.5"), ("-7.00 EUR", "-7"), ("1 234 567,89", "1234567.89"), ("5", "5"), ("1,234", "1.234"),
    ("1.2.3.4", "123.4"), (",5", "0.5"), ("12.", "12"), ("", None), ("n/a", None), (None, None), (".", None), ("1O,50", None), ("--1", None)])
def test_printed_amounts(spark, text, value):
    found = spark.createDataFrame([(text,)], "t string").select(reconciliation.printed_amount(F.col("t"))).first()[0]
    assert (found is None) == (value is None) and (value is None or float(found) == float(value))


def test_every_reconciliation_status(spark):
    line = lambda user, month, no, text: (user, date(2024, month, 1), no, date(2024, month, 2), None, text)
    lines = [line(1, 1, 1, "10,00"), line(1, 1, 1, "10,00"), line(1, 1, 2, "5.00"), line(1, 2, 1, "10,10"), line(1, 3, 1, None), line(2, 1, 1, "0,1"), line(2, 1, 2, "0,2")]
    txns = [txn(1, 1, (1, 3), "x"), txn(2, 1, (1, 4), "x", 5.0), txn(3, 1, (2, 4), "x"), txn(4, 1, (4, 4), "x", None, currency="SEK"), txn(5, 1, (5, 1), "x", booked=False),
            txn(6, 2, (1, 1), "x", 0.3)]
    found = reconciliation.reconcile(spark.createDataFrame(lines, SCHEMAS["statement_lines"]), spark.createDataFrame(txns, SCHEMAS["card_txns"])).collect()
    assert {(r.user_id, r.month.month): tuple(r)[2:] for r in found} == {
        (1, 1): (2, 0, 15.0, 2, 0, 15.0, 0.0, "balanced"), (1, 2): (1, 0, 10.1, 1, 0, 10.0, 0.1, "different"), (1, 3): (1, 1, 0.0, 0, 0, 0.0, 0.0, "missing_ledger"),
        (1, 4): (0, 0, 0.0, 1, 1, 0.0, 0.0, "missing_statement"), (2, 1): (2, 0, 0.3, 1, 0, 0.3, 0.0, "balanced")}
