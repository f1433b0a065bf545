"""Packing of tokenised documents into fixed-length training sequences.

Documents are cut into pieces of at most ``capacity`` tokens; pieces are packed best-fit
decreasing inside many small groups at once. A lower bound from dual feasible functions
tells for each group whether fewer sequences were possible. Groups that have a gap to their
bound, and the emptiest sequence of every group, exchange their pieces and are packed again,
until one group is left.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import store, store_in_small_batches, utf8
from tallyspark.llm.encoding import default_tokenizer_path, worker_encoder

CAPACITY = 4096
_IDS_TOGETHER = 1_000_000  # token ids a task holds before it passes them on


def token_pieces(docs: DataFrame, end_id: int, capacity: int = CAPACITY, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut each document into pieces.

    A document is its text's ids followed by ``end_id``; a null text is empty, so it is one
    piece of one token. Only documents longer than ``capacity`` are cut. Returns doc_id,
    piece, start, length, ids_crc32 (of little-endian unsigned 32-bit ids) and ids. Other columns of ``docs`` are ignored; repeated rows give repeated pieces.
    """
    path = tokenizer_path or default_tokenizer_path()

    def batch_of(doc_ids: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows))
        ends = np.cumsum([0, *columns[3]]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(columns[5]).astype(np.int32)))
        return pa.RecordBatch.from_arrays(
            [doc_ids.take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int32()), *(pa.array(c, pa.int64()) for c in columns[2:5]), ids],
            ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(path)
        for batch in batches:
            doc_ids, texts = batch.column(0), batch.column(1).to_pylist()
            rows, held = [], 0
            for i, text in enumerate(texts):
                ids = np.append(encoder.encode_text(text), np.array(end_id, "<u4"))
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append((i, piece, start, len(part), zlib.crc32(part), part))
                held += len(ids)
                if held > _IDS_TOGETHER:
                    yield batch_of(doc_ids, rows)
                    rows, held = [], 0
            if rows:
                yield batch_of(doc_ids, rows)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
    return docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text")).mapInArrow(cut, schema)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of ``lengths`` can beat.

    A dual feasible function f keeps every feasible sequence feasible, so the sum of f over
    all pieces, divided by the capacity, is a lower bound. Two families are tried: dropping
    pieces below a threshold while rounding those above its complement up to a whole
    sequence, and rounding to multiples of capacity / k.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * size)
    low = np.arange(1, capacity // 2 + 1)
    high = capacity - low
    thresholds = (number[-1] - number[high]) * capacity + total[high] - total[low - 1]
    best = max(int(total[-1]), int(thresholds.max(initial=0)))
    bound = -(-best // capacity)
    for k in range(1, 21):
        scaled = (k + 1) * size
        value = np.where(scaled % capacity == 0, k * size, scaled // capacity * capacity)  # f times k
        bound = max(bound, -(-int((counts * value).sum()) // (capacity * k)))
    return bound


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, and the free tokens of each sequence.

    The longest piece goes first, each into the fullest sequence that still has room. Ties
    keep the order given.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free: list[int] = []
    with_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    levels = 0  # bit f is set if a sequence has f free tokens
    order = np.argsort(-lengths, kind="stable")
    for i, n in zip(order.tolist(), lengths[order].tolist()):
        fitting = levels >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            b = with_free[room].pop()
            if not with_free[room]:
                levels ^= 1 << room
        else:
            room, b = capacity, len(free)
            free.append(capacity)
        bins[i], offsets[i] = b, capacity - room
        left = free[b] = room - n
        if left:
            with_free[left].append(b)
            levels |= 1 << left
    return bins, offsets, np.array(free, np.int64)


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_rows: int = 2048, max_rounds: int = 8) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which must have a ``length`` of 1..capacity.

    Every row is placed, repeated rows too; offsets in a sequence are gapless from 0. An
    empty table gives an empty result. A null or impossible length raises an error. A round
    handles groups of about ``group_rows`` pieces, whatever the size of the table.
    """
    rows = store_in_small_batches(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    placed = rows.where(F.col("length") == capacity).select(
        "_row", F.col("_row").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    waiting = rows.where((F.col("length") != capacity) | F.col("length").isNull()).select("_row", "length")

    def pack_group(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        if group["length"].isna().any() or lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"lengths must lie between 1 and {capacity}")
        group = group.sort_values(["length", "_row"])
        lengths = group["length"].to_numpy(np.int64)
        bins, offsets, free = best_fit_decreasing(lengths, capacity)
        reopened = free == free.max()
        if reopened.sum() > 1:  # one of the emptiest is enough
            reopened[np.flatnonzero(reopened)[1:]] = False
        if len(free) > lower_bound(lengths, capacity):
            reopened |= free > 0
        first = group["_row"].to_numpy()[np.unique(bins, return_index=True)[1]]
        return pd.DataFrame({"_row": group["_row"], "length": lengths, "sequence_id": first[bins],
                             "offset": offsets, "open": reopened[bins]})

    for turn in range(max_rounds):
        groups = math.ceil(waiting.count() / group_rows)
        if not groups:
            break
        packed = store(waiting.withColumn("_group", F.pmod(F.xxhash64("_row", F.lit(turn)), F.lit(groups)))
                       .groupBy("_group").applyInPandas(
            pack_group, "_row long, length long, sequence_id long, offset long, open boolean"), "packed")
        last = groups == 1 or turn == max_rounds - 1
        placed = placed.unionByName(packed.where(F.lit(last) | ~F.col("open")).select("_row", "sequence_id", "offset"))
        if last:
            break
        waiting = packed.where("open").select("_row", "length")
    return rows.join(placed, "_row").drop("_row")


def pack_documents(docs: DataFrame, end_id: int = 1, capacity: int = CAPACITY,
                   tokenizer_path: str | None = None) -> DataFrame:
    """Tokenise and pack ``docs``: one row per piece with its token ids, its sequence and its place
    there. The ids of a sequence are those of its pieces in the order of their offsets."""
    return pack(token_pieces(docs, end_id, capacity, tokenizer_path), capacity)
