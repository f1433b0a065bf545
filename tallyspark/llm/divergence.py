"""How far the sources of a language differ in their words, and in which.

A language's vocabulary is every term that enough of its documents hold. All terms are counted in
one pass over the texts: tasks number the terms of some thousand documents, sort these numbers and
return one row per source and term. Spark adds them up where all rows of a term meet, and drops the
rare terms there, before anything is stored.

Each source has a distribution over its language's vocabulary, smoothed by one. Two of them are
compared by Neyman's chi-square, in whole numbers, so every run gives the same result.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import split_words, store, utf8

SCALE = 1_000_000_000  # what a distribution adds up to, before smoothing and rounding
_FLUSH = 60_000_000  # bytes of terms, their numbers and documents that a task holds before it returns rows
_ROWS = 200_000  # in a batch
# Terms consist of ASCII letters, in lower case, and of all other characters beyond ASCII.
_TERMS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))


def _rows(docs: list[tuple[tuple, np.ndarray]], terms: pa.Array, names: list[str]) -> Iterator[pa.RecordBatch]:
    """One row per key and term of ``docs`` (key, numbers of its terms): how often, and in how many documents."""
    docs.sort(key=lambda doc: doc[0])
    keys, numbers = zip(*docs)
    new_key = np.array([True, *(a != b for a, b in itertools.pairwise(keys))])
    key_of = np.cumsum(new_key) - 1
    bits = len(docs).bit_length()
    tokens = np.concatenate(numbers).astype(np.int64) << bits | np.repeat(np.arange(len(docs)), [len(n) for n in numbers])
    tokens.sort()
    first = np.flatnonzero(np.diff(tokens, prepend=-1))  # of each term in each document
    term, key = tokens[first] >> bits, key_of[tokens[first] & (1 << bits) - 1]
    row = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(key, prepend=-1) != 0))
    n, held = np.diff(first[row], append=len(tokens)), np.diff(row, append=len(first))
    term, key = term[row], key[row]
    columns = [pa.array(column, pa.string()) for column in zip(*itertools.compress(keys, new_key))]
    for i in range(0, len(row), _ROWS):
        part = slice(i, i + _ROWS)
        yield pa.RecordBatch.from_arrays([*(c.take(pa.array(key[part])) for c in columns), terms.take(pa.array(term[part])),
                                          pa.array(n[part]), pa.array(held[part])], names)


def _count(docs: DataFrame, keys: list[str]) -> DataFrame:
    """keys, term, n (occurrences) and docs of the terms in ``docs``, in several rows to be added up."""
    names = [*keys, "term", "n", "docs"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, numbers = [], 0, defaultdict(itertools.count().__next__)
        for batch in batches:
            for *key, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = itertools.chain.from_iterable(split_words(text.translate(_TERMS)))
                found = np.fromiter(map(numbers.__getitem__, words), np.int32)
                if len(found):
                    held.append((tuple(key), found))
                    size += len(text) + 8 * len(found) + 300
                if size > _FLUSH:
                    yield from _rows(held, pa.array(list(numbers), pa.binary()), names)
                    held, size, numbers = [], 0, defaultdict(itertools.count().__next__)
        if held:
            yield from _rows(held, pa.array(list(numbers), pa.binary()), names)

    schema = ", ".join([*(f"{k} string" for k in keys), "term binary, n long, docs long"])
    return docs.select(*keys, "text").mapInArrow(count, schema)


def frequent_terms(docs: DataFrame, least: int = 3) -> DataFrame:
    """Counts of all terms in at least ``least`` documents of their language.

    ``docs`` has lang, text (binary) and any other strings to count by, none of them null. Returns
    these, term (binary), n (occurrences), lang_n (those in the whole language) and rows_of_term.
    """
    keys = ["lang", *(c for c in docs.columns if c not in ("lang", "text"))]
    # All rows of a term meet in one task, which adds them up and then knows if the term is frequent.
    counted = _count(docs, keys).repartition("lang", "term").groupBy(*keys, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("term", "lang")  # sorting by a column of few values first would take longer
    return (counted.select(*keys, "term", "n", F.sum("n").over(term).alias("lang_n"), F.count("*").over(term).alias("rows_of_term"),
                           F.sum("docs").over(term).alias("docs")).where(F.col("docs") >= least).drop("docs"))


def _share(n: Column, total: Column) -> Column:
    """1 + floor(SCALE * (n + 1) / total), exactly. Large counts take the slower decimals."""
    exact = lambda kind: F.call_function("div", F.lit(SCALE).cast(kind) * (n + 1).cast(kind), total.cast(kind))
    return 1 + F.when(n < 9 * SCALE, exact("long")).otherwise(exact("decimal(19,0)"))


def _apart(p: Column | str, q: Column | str) -> Column:
    """floor((p - q)² / q)"""
    p, q = (F.col(c) if isinstance(c, str) else c for c in (p, q))
    return F.call_function("div", (p - q) * (p - q), q)


def audit_sources(docs: DataFrame, least: int = 3, top: int = 200) -> DataFrame:
    """Compare the sources of each language in ``docs`` (text, lang, source; nulls count as '').

    Returns lang, source, part, item, value and rank (by value, then item). Part ``pair`` has one
    row for each other source of the language: how far this source's distribution is from that
    one's. Part ``term`` has the ``top`` terms that the source uses more than its language does as
    a whole. A source without kept terms has pairs only; a language without any has pairs of value
    0; an empty table gives an empty result. Repeated rows count each; other columns are ignored.
    """
    text = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), utf8("text").alias("text"))
    counted = store(frequent_terms(text, least), "term-counts")

    # One row per source of a language: its tokens, and the share of a term that it doesn't have.
    size = (counted.groupBy("lang", "rows_of_term").agg(F.count("*").alias("rows"))
            .groupBy("lang").agg(F.sum(F.expr("rows div rows_of_term")).alias("v")))
    tokens = counted.groupBy("lang", "source").agg(F.sum("n").alias("tokens"))
    sources = (text.select("lang", "source").distinct().join(tokens, ["lang", "source"], "left").join(size, "lang", "left")
               .select("lang", "source", F.coalesce("tokens", F.lit(0)).alias("tokens"), F.coalesce("v", F.lit(0)).alias("v")))
    sources = sources.withColumn("lang_tokens", F.sum("tokens").over(Window.partitionBy("lang"))).withColumn("id", F.monotonically_increasing_id())
    sources = store(sources.withColumn("none", F.when(F.col("v") > 0, _share(F.lit(0).cast("long"), F.col("tokens") + F.col("v")))), "sources")
    shares = counted.join(sources, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("tokens") + F.col("v")))

    # All terms are first taken as absent from both sources, then mended where one or both have them.
    side = lambda s, extra=(): sources.select("lang", *(F.col(c).alias(f"{c}_{s}") for c in ("source", "id", "none")), *extra)
    pairs = store(side("a", ["v"]).join(side("b"), "lang").where("id_a <> id_b"), "source-pairs")
    neither = _apart("none_a", "none_b")
    having = shares.groupBy("id", "p").agg(F.count("*").alias("terms"))  # many terms are equally frequent
    of = lambda s: pairs.join(having.withColumnRenamed("id", f"id_{s}"), f"id_{s}")
    # Terms of one source only are in no pair; of the others, each pair is joined once and valued both ways.
    x, y = (shares.where("rows_of_term > 1").select("lang", "term", *(F.col(c).alias(f"{c}_{s}") for c in ("id", "none", "p"))) for s in "ab")
    both = lambda a, b: F.sum(_apart(f"p_{a}", f"p_{b}") - _apart(f"p_{a}", f"none_{b}") - _apart(f"none_{a}", f"p_{b}") + _apart(f"none_{a}", f"none_{b}"))
    shared = x.join(y, ["term", "lang"]).where("id_a < id_b").groupBy("id_a", "id_b").agg(both("a", "b").alias("there"), both("b", "a").alias("back"))
    parts = [pairs.withColumn("value", F.when(F.col("v") > 0, F.col("v") * neither).otherwise(0)),
             of("a").withColumn("value", F.col("terms") * (_apart("p", "none_b") - neither)),
             of("b").withColumn("value", F.col("terms") * (_apart("none_a", "p") - neither)),
             shared.selectExpr("stack(2, id_a, id_b, there, id_b, id_a, back) as (id_a, id_b, value)")]
    every = parts[0].select("id_a", "id_b", "value")
    for part in parts[1:]:
        every = every.unionByName(part.select("id_a", "id_b", "value"))
    distances = (every.groupBy("id_a", "id_b").agg(F.sum("value").alias("value")).join(pairs, ["id_a", "id_b"])
                 .select("lang", F.col("source_a").alias("source"), F.col("source_b").alias("item"), "value"))

    telling = (shares.withColumn("q", _share(F.col("lang_n"), F.col("lang_tokens") + F.col("v"))).where("p > q")
               .select("lang", "source", F.col("term").cast("string").alias("item"), _apart("p", "q").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked(distances, "pair").unionByName(ranked(telling, "term").where(F.col("rank") <= top))
