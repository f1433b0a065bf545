"""Packing of tokenised documents into training sequences without padding.

Documents are cut into pieces of at most ``capacity`` tokens, and the pieces dealt at random
into many groups, each packed on its own: the longest piece first, each into the first sequence
with room. The sequences of a group are the leaves of a tournament tree whose nodes hold the most
room below them, so the first one that fits is found by walking down from the root.

What first-fit leaves open is closed by cutting: the emptiest sequences are taken apart again and
fill the gaps of the others. The rest of a group, less than one sequence, is cut into sequences
whose lengths are powers of two. Trainers take those as they are, so no padding is needed at all.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import utf8
from tallyspark.llm.encoding import default_tokenizer_path, worker_encoder

_IDS_TOGETHER = 1_000_000  # token ids a task holds before it passes them on
_MOST_SEQUENCES = 1 << 24  # in one group


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Sequence number of each piece. Pieces of equal length keep their order."""
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)
    found = np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for i, n in zip(order.tolist(), lengths[order].tolist()):
        node = 1
        while node < leaves:
            node *= 2
            node += room[node] < n
        found[i] = node - leaves
        room[node] -= n
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return found


def fill_sequences(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """(piece, start in the piece, length, sequence, offset) of every part. All sequences are full,
    but for the last ones, whose lengths are different powers of two below ``capacity``."""
    first = first_fit_decreasing(lengths, capacity)
    used = np.bincount(first, lengths).astype(np.int64)
    full, rest = divmod(int(lengths.sum()), capacity)
    number = np.full(len(used), -1)
    number[np.argsort(-used, kind="stable")[:full]] = np.arange(full)
    parts, ends, loose = [], [0] * full, []
    for piece, (sequence, n) in enumerate(zip(number[first].tolist(), lengths.tolist())):
        if sequence < 0:
            loose.append((piece, n))
        else:
            parts.append((piece, 0, n, sequence, ends[sequence]))
            ends[sequence] += n
    gaps = [(i, end, capacity - end) for i, end in enumerate(ends) if end < capacity]
    powers = [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
    gaps += [(full + i, 0, power) for i, power in enumerate(powers)]
    open_gaps = iter(gaps)
    room = 0
    for piece, n in loose:
        start = 0
        while start < n:
            if not room:
                sequence, offset, room = next(open_gaps)
            size = min(room, n - start)
            parts.append((piece, start, size, sequence, offset))
            start, offset, room = start + size, offset + size, room - size
    return parts


def fill_with_documents(docs: DataFrame, end_id: int = 1, capacity: int = 2048, group_bytes: int = 4_000_000,
                        seed: int = 17, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack all their tokens, one row per piece.

    A document is its text's ids followed by ``end_id``; a null text is empty, so it is one token.
    Returns doc_id, start (the document's ids before the piece), length, ids_crc32, doc_tokens,
    sequence_id, offset (in the sequence, gapless from 0) and ids (little-endian unsigned 32-bit
    integers). Repeated rows are packed each; other columns are ignored; an empty table gives an
    empty result. A group gets about ``group_bytes`` of text, whatever the size of the table or of
    a single text, since pieces are dealt one by one.
    """
    path = tokenizer_path or default_tokenizer_path()
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 1
    groups = math.ceil(size / group_bytes)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(path)
        end = np.array([end_id], encoder.encode_text(b"").dtype)
        names, kinds = ["row", "doc_id", "doc_tokens", "start", "ids"], [pa.int64()] * 4 + [pa.binary()]
        for batch in batches:
            rows, held = [], 0
            for row, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.append(encoder.encode_text(text), end)
                rows += [(row, doc_id, len(ids), i, ids[i:i + capacity].tobytes()) for i in range(0, len(ids), capacity)]
                held += len(ids)
                if held > _IDS_TOGETHER:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def pack(key: tuple, group: pa.Table) -> pa.Table:
        doc_ids, totals, starts = (group[c].to_pylist() for c in ("doc_id", "doc_tokens", "start"))
        lengths = np.minimum(np.array(totals) - np.array(starts), capacity)
        texts = group["ids"].to_pylist()
        wide = [np.frombuffer(t, f"<u{len(t) // n}").astype("<u4") for t, n in zip(texts, lengths.tolist())]
        rows = []
        for piece, start, n, sequence, offset in fill_sequences(lengths, capacity):
            ids = wide[piece][start:start + n].tobytes()
            rows.append((doc_ids[piece], starts[piece] + start, n, zlib.crc32(ids), totals[piece],
                         key[0].as_py() * _MOST_SEQUENCES + sequence, offset, ids))
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64()] * 7 + [pa.binary()])],
                        names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

    pieces = (docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), utf8("text").alias("text"))
              .mapInArrow(cut, "row long, doc_id long, doc_tokens long, start long, ids binary"))
    group = F.pmod(F.xxhash64("row", "start", F.lit(seed)), F.lit(groups))
    return pieces.select("doc_id", "doc_tokens", "start", "ids", group.alias("group")).groupBy("group").applyInArrow(
        pack, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary")
