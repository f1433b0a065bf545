"""Licence notices in documents, found by diagonal voting.

All runs of k words in a text are joined to the places of the same runs in known notices. A
match votes for the diagonal "place in the text minus place in the notice". A copy of a notice
puts all its votes on one diagonal; one with words added or left out spreads them over a few
neighbouring diagonals, which are merged. A span counts if enough of the notice's runs are
found there, each checked word by word.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import store

RUN = 3  # words per run; shorter notices use runs of their own length


@dataclass(frozen=True)
class Notice:
    label: str
    text: str
    exact: bool = False  # every word must stand in its place, and each place is counted


PHRASES = (
    Notice("cc-by", "cc by", exact=True),
    Notice("gpl", "general public license", exact=True),
    Notice("reserved", "all rights reserved", exact=True),
)
# Wordings by which well-known licences announce themselves.
NOTICES = PHRASES + (
    Notice("apache-2.0", "licensed under the apache license version 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met"),
    Notice("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3"),
    Notice("gpl-notice", "this program is free software you can redistribute it and or modify it under the terms of the "
                         "gnu general public license as published by the free software foundation"),
    Notice("mit", "released under the mit license"),
    Notice("mit-grant", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                        "associated documentation files to deal in the software without restriction"),
    Notice("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain"),
)


def words_of(text: str) -> Column:
    """Lower-case words: runs of digits, letters and characters beyond ASCII."""
    # The Kelvin sign is the only character beyond ASCII that becomes an ASCII letter in lower case.
    lower = F.lower(F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("K"), F.lit("é")))
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, least_share: float = 0.6, drift: int = 3) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): row, doc_id, n_words and ``spans``.

    ``spans`` lists label, exact, first_word, last_word (the starts of the first and last run
    found) and share (of the notice's runs), or is empty. Votes at most ``drift`` diagonals
    apart belong to one span; spans with less than ``least_share`` are left out. A null text
    has no words. Other columns are ignored, repeated rows are searched each.
    """
    split = [(i, n, re.findall(r"[0-9a-z]+", n.text.lower())) for i, n in enumerate(notices)]
    sizes = sorted({min(RUN, len(words)) for _, _, words in split})
    known = [(i, n.label, n.exact, len(words) - k + 1, k, place, words[place:place + k])
             for i, n, words in split for k in [min(RUN, len(words))] for place in range(len(words) - k + 1)]
    spark = docs.sparkSession
    runs = spark.createDataFrame(known, "notice int, label string, exact boolean, runs int, k int, place int, run array<string>")
    hashes = F.lit(None).cast("long")
    for k in sizes:
        hashes = F.when(F.col("k") == k, F.xxhash64(*(F.col("run")[j] for j in range(k)))).otherwise(hashes)
    # One more row, found once in every text, carries the texts without any match along.
    every = spark.createDataFrame([(-1, 0)], "notice int, k int").withColumn("hash", F.lit(0).cast("long"))
    runs = runs.withColumn("hash", hashes).unionByName(every, allowMissingColumns=True)

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), words_of("text").alias("words"))
    # Hashing after the explode keeps it in generated code; a run beyond the text's end has none.
    run_hash = lambda k: F.when(F.col("at") + k <= F.size("words"), F.xxhash64(*(F.get("words", F.col("at") + j) for j in range(k))))
    hashed = F.array(F.struct(F.lit(0).alias("k"), F.when(F.col("at") == 0, F.lit(0).cast("long")).alias("hash")),
                     *(F.struct(F.lit(k).alias("k"), run_hash(k).alias("hash")) for k in sizes))
    votes = (texts.select("row", "doc_id", "words", F.explode(F.sequence(F.lit(0), F.size("words"))).alias("at"))
             .select("row", "doc_id", "words", "at", F.inline(hashed))
             .join(F.broadcast(runs), ["k", "hash"])
             .where((F.col("notice") < 0) | (F.expr("slice(words, at + 1, k)") == F.col("run")))
             .select("row", "doc_id", F.size("words").alias("n_words"), "notice", "label", "exact", "runs", "place", "at"))
    votes = store(votes, "notice-votes")

    diagonals = votes.where("notice >= 0").groupBy("row", "notice", "label", "exact", "runs", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.count("*").alias("found"), F.min("at").alias("first_word"), F.max("at").alias("last_word"))
    along = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > drift), F.lit(True))
    spans = (diagonals.withColumn("span", F.sum(apart.cast("int")).over(along)).groupBy("row", "notice", "label", "exact", "runs", "span")
             .agg(F.least(F.sum("found") / F.col("runs"), F.lit(1.0)).alias("share"), F.min("first_word").alias("first_word"),
                  F.max("last_word").alias("last_word"))
             .where(F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(least_share))
             .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("first_word", "last_word", "label", "exact", "share"))).alias("spans")))
    empty = F.array().cast("array<struct<first_word:int,last_word:int,label:string,exact:boolean,share:double>>")
    return votes.where("notice < 0").select("row", "doc_id", "n_words").join(spans, "row", "left").withColumn(
        "spans", F.coalesce("spans", empty))
