"""Exact duplicate texts, found by exchanging compressed fingerprints instead of texts.

1. Every partition cuts its texts' hashes to short fingerprints, sorts them and sends them,
   Golomb-coded, to the owners of the fingerprint ranges. A fingerprint has only about eight
   bits more than are needed to number the rows, so a message costs about ten bits per text
   plus the logarithm of the number of partitions.
2. Owners answer with one bit per fingerprint: did another partition send it too?
3. Only rows whose bit is set, or that repeat within their partition, are suspects. Their
   texts are shuffled and compared byte by byte; every other row is unique.

A partition sends a fingerprint once however often it holds it, so a text that makes up a
third of the table weighs no more than any other.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import broadcast_up_to, keep_rows, row_hash, store

SUSPECT_KEYS_TO_BROADCAST = 1_000_000  # 8-byte keys


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted distinct integers as Golomb-Rice codes of their gaps.

    The unary quotients come first and the fixed-width remainders after them, so both can be
    written and read as whole arrays.
    """
    gaps = np.diff(values.astype(np.int64), prepend=-1) - 1
    width = max(0, int(math.log2(gaps.mean() * math.log(2) + 1e-9))) if len(gaps) and gaps.mean() > 1 else 0
    ends = np.cumsum((gaps >> width) + 1)
    unary = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    remainders = (gaps[:, None] >> np.arange(width)) & 1
    return struct.pack("<IBQ", len(values), width, len(unary)) + np.packbits(unary).tobytes() + np.packbits(
        remainders.astype(np.uint8)).tobytes()


def golomb_decode(message: bytes) -> np.ndarray:
    """The integers of ``golomb_encode``."""
    count, width, unary_bits = struct.unpack_from("<IBQ", message)
    data = np.frombuffer(message, np.uint8, offset=struct.calcsize("<IBQ"))
    unary = np.unpackbits(data[:-(-unary_bits // 8)], count=unary_bits)
    gaps = (np.diff(np.flatnonzero(unary), prepend=-1) - 1) << width
    if width:
        bits = np.unpackbits(data[-(-unary_bits // 8):], count=count * width).reshape(count, width)
        gaps = gaps + (bits.astype(np.int64) << np.arange(width)).sum(axis=1)
    return np.cumsum(gaps + 1) - 1


def _suspects(docs: DataFrame) -> DataFrame:
    """doc_id, text_sha256, a unique _row, and whether another row may have the same text."""
    rows = docs.count()
    bits = min(60, max(16, math.ceil(math.log2(rows + 1)) + 8))
    owners = max(16, math.ceil(rows / 1_000_000))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [b for b in batches if len(b)]
        if not held:
            return
        own = pd.concat(held, ignore_index=True)
        sender = TaskContext.get().partitionId()
        prints, place, count = np.unique(own.pop("print").to_numpy(), return_inverse=True, return_counts=True)
        owner = (prints * owners) >> bits
        first = np.searchsorted(owner, np.arange(owners + 1))
        own["_row"] = (sender << 33) + np.arange(len(own))
        own["sender"], own["owner"] = sender, owner[place]
        own["rank"], own["repeated"], own["message"] = place - first[owner[place]], count[place] > 1, None
        yield own
        sent = [i for i in range(owners) if first[i] < first[i + 1]]
        yield pd.DataFrame({"doc_id": None, "text_sha256": None, "row_hash": None, "_row": None, "sender": sender, "owner": sent,
                            "rank": None, "repeated": None,
                            "message": [golomb_encode(prints[first[i]:first[i + 1]]) for i in sent]})

    def answer(messages: pd.DataFrame) -> pd.DataFrame:
        values = [golomb_decode(m) for m in messages["message"]]
        _, place, count = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
        shared = np.split(count[place] > 1, np.cumsum([len(v) for v in values])[:-1])
        return pd.DataFrame({"sender": messages["sender"], "owner": messages["owner"],
                             "bitmap": [np.packbits(s).tobytes() for s in shared]})

    digests = docs.select(F.col("doc_id").cast("long"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"),
                          row_hash(docs).alias("row_hash"))
    exchange = store(digests.withColumn("print", F.shiftrightunsigned(F.xxhash64("text_sha256"), 64 - bits)).mapInPandas(
        send, "doc_id long, text_sha256 string, row_hash long, _row long, sender int, owner int, rank int, repeated boolean, message binary"),
        "fingerprints")
    answers = (exchange.where("message is not null").select("sender", "owner", "message").groupBy("owner")
               .applyInPandas(answer, "sender int, owner int, bitmap binary"))
    bit = F.expr("(cast(conv(hex(substring(bitmap, rank div 8 + 1, 1)), 16, 10) as int) >> (7 - rank % 8)) & 1")
    return exchange.where("message is null").join(answers, ["sender", "owner"]).select(
        "doc_id", "text_sha256", "row_hash", "_row", (F.col("repeated") | (bit == 1)).alias("suspect"))


def find_exact_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256
    and row_hash (64 bits).

    Texts are equal if their bytes are; a null text equals an empty one. Of equal texts the
    row with the largest doc_id stays (a null id is the smallest); if that row is repeated,
    one of its copies stays. Other columns are ignored. An empty table gives an empty result.
    Two different texts with one SHA-256 raise an error instead of being merged.
    """
    rows = store(_suspects(docs), "suspects")
    suspects = rows.where("suspect")
    keys = store(suspects.select(F.xxhash64("text_sha256").alias("_key")).distinct(), "suspect-keys")
    texts = (docs.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("text_sha256", F.sha2("text", 256))
             .join(broadcast_up_to(keys, SUSPECT_KEYS_TO_BROADCAST), F.xxhash64("text_sha256") == F.col("_key"), "left_semi"))
    checked = texts.groupBy("text_sha256", "text").agg(F.count("*").alias("n")).groupBy("text_sha256").agg(
        F.count("*").alias("different_texts"), F.sum("n").alias("group_size"))
    stays = suspects.groupBy("text_sha256").agg(F.max(F.struct("doc_id", "_row")).alias("stays"))
    groups = store(checked.join(stays, "text_sha256").select(
        "text_sha256", F.col("stays.doc_id").alias("keep_id"), F.col("stays._row").alias("_keep_row"),
        F.when(F.col("different_texts") == 1, F.col("group_size")).otherwise(
            F.raise_error(F.lit("two different texts have the same SHA-256"))).alias("group_size")), "copy-groups")
    found = suspects.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", (F.col("_row") == F.col("_keep_row")).alias("kept"), "text_sha256", "row_hash")
    unique = rows.where("not suspect").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"),
        "text_sha256", "row_hash")
    return unique.unionByName(found)


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, without the rows that ``find_exact_copies`` drops."""
    return keep_rows(docs, find_exact_copies(docs))
