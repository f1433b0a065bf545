"""Divergence of sources against the definition, term by term."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tallyspark.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long"
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def brute_force(rows, least, top):
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t)
    docs = [(lang or "", source or "", Counter(map(lower, TERM.findall(text or "")))) for _, text, lang, source, *_ in rows]
    result = []
    for lang in {d[0] for d in docs}:
        held = Counter(t for la, _, terms in docs if la == lang for t in terms)
        kept = [t for t, n in held.items() if n >= least]

        def shares(of):
            counts = Counter()
            for la, source, terms in docs:
                if la == lang and of in (None, source):
                    counts.update({t: terms[t] for t in kept if terms[t]})
            total = sum(counts.values()) + len(kept)
            return counts, {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        every = {s: shares(s) for s in {d[1] for d in docs if d[0] == lang}}
        usual = shares(None)[1]
        for source, (counts, p) in every.items():
            pair = [(-sum((p[t] - q[t])**2 // q[t] for t in kept), o.encode(), o) for o, (_, q) in every.items() if o != source]
            term = [(-((p[t] - usual[t])**2 // usual[t]), t.encode(), t) for t in kept if counts[t] and p[t] > usual[t]]
            for part, items in (("pair", sorted(pair)), ("term", sorted(term)[:top])):
                result += [(lang, source, part, item, -value, i) for i, (value, _, item) in enumerate(items, 1)]
    return Counter(result)


def test_equals_brute_force(spark):
    draw = random.Random(8)
    words = ["".join(draw.choices("abé", k=draw.choice([1, 2, 3, 4, 5, 9, 12, 13, 30, 40]))) for _ in range(150)] + ["x" * 500, "x" * 499 + "ü"]
    text = lambda: " ".join(draw.choices(words, k=draw.randrange(60))) + draw.choice(["", ".", " A1b_É", "!ABE\n"])
    rows = [(i, text(), draw.choice(["en", "en", "de", None]), draw.choice(["s1", "s2", "é", None]), "x", 1) for i in range(120)]
    rows += [(1, None, "en", "nothing", None, None), (2, "12 3", "zz", "a", None, None), (3, "", "zz", "b", None, None), rows[4], rows[4]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = Counter(tuple(r) for r in divergence.audit_sources(docs, top=20).collect())
    assert found == brute_force(rows, 3, 20)
    assert divergence.audit_sources(docs.where("false")).count() == 0


def test_large_counts_stay_exact(spark):
    made = [(n, n + extra) for n in (0, 1, 8_999_999_999, 9_000_000_000, 7 * 10**14) for extra in (1, 3, 10**12)]
    rows = spark.createDataFrame(made, "n long, total long")
    found = rows.select("n", "total", divergence._share(rows.n, rows.total).alias("p")).collect()
    assert all(r.p == 1 + 10**9 * (r.n + 1) // r.total for r in found)


def test_rare_prefixes_are_dropped_and_long_terms_kept(spark):
    rows = [("en", t.encode()) for t in ["abcdefgh abcdxx", "abcdefgh abcdyy", "abcdefgh qqqq", "qqqq " + "z" * 100, "z" * 100, "z" * 100 + " abcdzz"]]
    kept = divergence.frequent_terms(spark.createDataFrame(rows, "lang string, text binary")).collect()
    assert sorted(bytes(r.term) for r in kept) == [b"abcdefgh", b"z" * 100]


def test_texts_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def text(n):
        read.add(1)
        return "everywhere " * n + "a considerably longer term than others"

    docs = spark.range(1, 6).select(F.udf(text)("id").alias("text"), F.lit("en").alias("lang"), F.col("id").cast("string").alias("source"))
    assert divergence.audit_sources(docs).where("part = 'pair'").count() == 20
    assert read.value == 5


def test_counts_taken_in_parts_add_up(spark, monkeypatch):
    rows = [("en", s, t.encode()) for s, t in [("x", "b a a"), ("y", "a b c"), ("x", "a c c c"), ("y", "b a"), ("x", "d d d d")]] + [("de", "x", b"a a a")]
    docs = spark.createDataFrame(rows, "lang string, source string, text binary").coalesce(1)
    expected = [("x", "a", 3, 5, 2), ("x", "b", 1, 3, 2), ("y", "a", 2, 5, 2), ("y", "b", 2, 3, 2)]
    for flush in (divergence._FLUSH, 700, 1):
        monkeypatch.setattr(divergence, "_FLUSH", flush)
        found = divergence.frequent_terms(docs).collect()
        assert sorted((r.source, r.term.decode(), r.n, r.lang_n, r.rows_of_term) for r in found) == expected
