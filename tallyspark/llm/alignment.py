"""Which tokens of one tokenizer stand where another tokenizer puts which of its own.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the two are
linked; between two such places lies a group of tokens that cover the same text.

The links of a corpus are kept as an inverted index: for every pair of token ids, a compressed
bitmap of the documents that hold the pair. Further bitmaps hold how often: the binary digits of
a document's links beyond the first, one plane for each digit. Documents are numbered in blocks, so
the union of a pair's bitmaps over all blocks has as many documents as they have set bits
together, and links are counted by weighing each plane's bits. The index also carries the counts
back: each block's postings tell its documents how common their links are in the whole corpus.
"""

from __future__ import annotations

import hashlib
import os
import re
from codecs import charmap_decode
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from string import ascii_lowercase
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import store, utf8
from tallyspark.llm.encoding import BYTE_LETTERS

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# No token of either kind lies across a single space between two other characters.
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_PART = 1_000_000  # characters of a text looked at together
_PLACES = 1 << 16  # documents in a block at most
_LINKS_TOGETHER = 1_000_000  # distinct links of documents in a block, about
_MAX_WORDS = 400_000

_COLUMNS = {"block": pa.int64(), "place": pa.int64(), "doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(),
            "groups_sha256": pa.string(), "pair": pa.int64(), "plane": pa.int32(), "n": pa.int64(), "bitmap": pa.binary()}
_SCHEMA = ("block long, place long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
           "pair long, plane int, n long, bitmap binary")


def _batch(**columns: pa.Array) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([columns[c].cast(t) if c in columns else pa.nulls(n, t) for c, t in _COLUMNS.items()], [*_COLUMNS])


class AlignedWords(dict):
    """Words met so far. Each has its groups as text, its links, and its tokens of either kind.

    A link's number is the first id times the size of the second vocabulary, plus the second id.
    The value is None if the tokens don't give the word's own bytes. Where no token can join the last
    letter with the mark after it, "word," is put together from what is known of "word" and ",".
    """

    def __init__(self, folder: str):
        import sentencepiece
        from tokenizers import Tokenizer
        self._a = Tokenizer.from_file(os.path.join(folder, BYTE_FILE))
        self._a.encode_special_tokens = True
        self._merge_a = self._a.model
        self._b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))
        byte_of = {letter: i for i, letter in enumerate(BYTE_LETTERS)}
        self._bytes_a = [bytes(byte_of.get(c, 0) for c in self._a.id_to_token(i) or "") for i in range(self._a.get_vocab_size())]
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._bytes_b = [bytes([int(p[1:-1], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self._texts = [*map(str, range(max(len(self._bytes_a), len(self._bytes_b))))]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError(f"{PIECE_FILE} has pieces across words")
        self._joined = {x + y for p in pieces for x, y in pairwise(p)}
        self._after_letter: dict[str, tuple | None] = {}

    def _align(self, text: bytes, a: list[int], b: list[int]) -> tuple[str, bytes, int, int] | None:
        """What is kept of a text with these tokens."""
        parts_a, parts_b = [self._bytes_a[i] for i in a], [self._bytes_b[i] for i in b]
        if not b"".join(parts_a) == text == b"".join(parts_b):
            return None
        ends_a, ends_b = [*accumulate(map(len, parts_a))], [*accumulate(map(len, parts_b))]
        names, groups, links, i, j = self._texts, [], [], 0, 0
        if ends_a == ends_b:
            return (";".join([f"{names[x]}|{names[y]}" for x, y in zip(a, b)]), pack(f"={len(a)}q", *[x * len(self._bytes_b) + y for x, y in zip(a, b)]),
                    len(a), len(b))
        for end in sorted({*ends_a}.intersection(ends_b)):
            to_i, to_j = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
            groups.append(f"{','.join([names[x] for x in a[i:to_i]])}|{','.join([names[x] for x in b[j:to_j]])}")
            links.append(a[to_i - 1] * len(self._bytes_b) + b[to_j - 1])
            i, j = to_i, to_j
        return ";".join(groups), pack(f"={len(links)}q", *links), len(a), len(b)

    def _tail(self, marks: str) -> tuple | None:
        """``marks`` as they stand after a letter that no token joins with them."""
        if marks not in self._after_letter:
            letter = next((c for c in ascii_lowercase if c + marks[0] not in self._joined), None)
            a, b = (self._a.encode(f" {letter}{marks}", add_special_tokens=False).ids, self._b.encode(f"{letter}{marks}")) if letter else ([], [])
            self._after_letter[marks] = self._align(marks.encode(), a[1:], b[1:])
        return self._after_letter[marks]

    def __missing__(self, word: str) -> tuple[str, bytes, int, int] | None:
        core = word.rstrip(".,;:!?")
        if (len(core) < len(word) and core.isalpha() and word[len(core) - 1:len(core) + 1] not in self._joined
                and (first := self[core]) and (rest := self._tail(word[len(core):]))):
            found = f"{first[0]};{rest[0]}", first[1] + rest[1], first[2] + rest[2], first[3] + rest[3]
        elif word.isalpha() and max(word) < "\u0250":  # Latin letters are never cut before merging
            text = b" " + word.encode()
            found = self._align(text, [t.id for t in self._merge_a.tokenize(charmap_decode(text, "strict", BYTE_LETTERS)[0])], self._b.encode(word))
        else:
            found = self._align((" " + word).encode("utf-8", "replace"), self._a.encode(" " + word, add_special_tokens=False).ids, self._b.encode(word))
        if len(self) > _MAX_WORDS:
            self.clear()
        self[word] = found
        return found


_known: dict[str, AlignedWords] = {}


def _words(folder: str) -> AlignedWords:
    """Those of this Python worker, kept from task to task."""
    if folder not in _known:
        _known[folder] = AlignedWords(folder)
    return _known[folder]


def split_text(text: str) -> Iterator[list[str]]:
    """Words that both tokenizers treat one by one, without the space before each; those of a part at a time."""
    start = 0
    while len(text) - start > _PART and (space := _BETWEEN_WORDS.search(text, start + _PART)):
        yield _BETWEEN_WORDS.split(text[start:space.start()])
        start = space.end()
    yield _BETWEEN_WORDS.split(text[start:])


def align_text(text: bytes, words: AlignedWords) -> tuple[int, int, int, str, np.ndarray, np.ndarray]:
    """Tokens of either kind, groups, their digest, distinct links and how often each occurs."""
    nothing = 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
    try:
        whole = text.decode()
    except UnicodeDecodeError:
        return nothing
    if not whole:
        return nothing
    digest, n_a, n_b, n_groups, parts = hashlib.sha256(), 0, 0, 0, []
    for part in split_text(whole):
        found = [words[w] for w in part]
        if None in found:
            return nothing
        groups, links, a, b = zip(*found)
        digest.update((";" * bool(parts) + ";".join(groups)).encode())
        pairs, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
        parts.append((pairs, times))
        n_a, n_b, n_groups = n_a + sum(a), n_b + sum(b), n_groups + int(times.sum())
    return n_a, n_b, n_groups, digest.hexdigest(), *map(np.concatenate, zip(*parts))


def compress(pairs: np.ndarray, places: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Bitmaps of sorted (pair, place), as pairs, set bits and bytes: 16-bit places, or all ``size`` bits where that is shorter."""
    first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
    ends = np.append(first[1:], len(pairs))
    n, keys = ends - first, pairs[first]
    dense = 2 * n > (size + 7) // 8
    if dense.any():
        bits = np.zeros((int(dense.sum()), size), bool)
        of_dense = np.repeat(dense, n)
        bits[np.repeat(np.arange(len(bits)), n[dense]), places[of_dense]] = True
        yield keys[dense], n[dense], pa.array([row.tobytes() for row in np.packbits(bits, axis=1)], pa.binary())
        places, keys, n = places[~of_dense], keys[~dense], n[~dense]
    if len(n):
        offsets = np.concatenate([[0], 2 * np.cumsum(n)]).astype(np.int32)
        yield keys, n, pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(places.astype("<u2").tobytes())])


def places_of(bitmaps: list[bytes], n: np.ndarray) -> np.ndarray:
    """The set bits of all bitmaps, one after the other. ``n`` has how many each has."""
    return np.concatenate([np.zeros(0, np.int64), *(
        np.frombuffer(b, "<u2") if len(b) == 2 * k else np.flatnonzero(np.unpackbits(np.frombuffer(b, np.uint8))) for b, k in zip(bitmaps, n.tolist()))]).astype(np.int64)


@dataclass
class Alignment:
    """``documents``: doc_id, n_a, n_b, n_groups, groups_sha256, and the block and place in it.
    ``postings``: block, pair, plane, n (set bits) and bitmap. ``second_size``: see AlignedWords."""
    documents: DataFrame
    postings: DataFrame
    second_size: int

    def pairs(self) -> DataFrame:
        """pair, a_id, b_id, in how many documents it occurs, links, and whether no pair with its b_id has more."""
        weight = F.expr("if(plane = 0, 1L, shiftleft(1L, plane - 1))")
        b_id = F.col("pair") % self.second_size
        counts = self.postings.groupBy("pair").agg(
            F.sum(F.when(F.col("plane") == 0, F.col("n")).otherwise(0)).alias("documents"), F.sum(F.col("n") * weight).alias("links"))
        counts = store(counts.select("pair", F.floor(F.col("pair") / self.second_size).alias("a_id"), b_id.alias("b_id"), "documents", "links"), "token-pairs")
        most = counts.groupBy("b_id").agg(F.max("links").alias("most"))
        return counts.join(most, "b_id").select("pair", "a_id", "b_id", "documents", "links", (F.col("links") == F.col("most")).alias("best"))


def align(docs: DataFrame, tokenizer_folder: str | None = None) -> Alignment:
    """Align the two tokenizers on every text of ``docs`` (doc_id, text).

    A null, empty or undecodable text has no tokens, nor has one that the tokens don't give
    back byte for byte. Repeated rows are documents of their own; other columns are ignored; an
    empty table gives empty results.
    """
    from sentencepiece import SentencePieceProcessor
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, block = _words(folder), TaskContext.get().partitionId() << 24
        rows: list[tuple] = []
        held, times = [], []
        size = 0

        def finished() -> Iterator[pa.RecordBatch]:
            names = ("doc_id", "n_a", "n_b", "n_groups", "groups_sha256")
            yield _batch(block=pa.array([block] * len(rows)), place=pa.array(range(len(rows))), **{c: pa.array(v, _COLUMNS[c]) for c, v in zip(names, zip(*rows))})
            keys, n = np.concatenate([np.zeros(0, np.int64), *held]), np.concatenate([np.zeros(0, np.int64), *times])
            order = np.argsort(keys)
            keys, n = keys[order], n[order]
            if len(keys):  # parts of one long text may repeat a link
                first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
                keys, n = keys[first], np.add.reduceat(n, first)
            planes = [np.ones(len(keys), bool), *(((n - 1) >> b & 1).astype(bool) for b in range(int(n.max(initial=1) - 1).bit_length()))]
            for plane, chosen in enumerate(planes):
                if chosen.any():
                    for pairs, bits, bitmaps in compress(keys[chosen] // _PLACES, keys[chosen] % _PLACES, len(rows)):
                        yield _batch(block=pa.array([block] * len(pairs)), pair=pa.array(pairs), plane=pa.array([plane] * len(pairs)), n=pa.array(bits), bitmap=bitmaps)

        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                *counts, pairs, often = align_text(text, words)
                held.append(pairs * _PLACES + len(rows))
                times.append(often)
                rows.append((doc_id, *counts))
                size += len(pairs)
                if size > _LINKS_TOGETHER or len(rows) == _PLACES:
                    yield from finished()
                    block, size = block + 1, 0
                    rows.clear(), held.clear(), times.clear()
        if rows:
            yield from finished()

    found = store(docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text")).mapInArrow(index, _SCHEMA), "token-links")
    return Alignment(found.where("pair is null").select("block", "place", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256"),
                     found.where("pair is not null").select("block", "pair", "plane", "n", "bitmap"),
                     SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE)).get_piece_size())


def score_documents(aligned: Alignment) -> DataFrame:
    """The documents with n_links, n_best (links whose pair is the most frequent of its second
    token, ties included) and count_sum (the corpus-wide counts of all its links together)."""
    def send_back(group: pa.Table) -> pa.Table:
        n, plane, links = (group[c].to_numpy() for c in ("n", "plane", "links"))
        weight = np.where(plane == 0, 1, 1 << np.maximum(plane.astype(np.int64) - 1, 0))
        places = places_of(group["bitmap"].to_pylist(), n)
        count_sum, n_best = np.zeros(places.max() + 1, np.int64), np.zeros(places.max() + 1, np.int64)
        np.add.at(count_sum, places, np.repeat(weight * links, n))
        np.add.at(n_best, places, np.repeat(weight * group["best"].to_numpy(), n))
        return pa.table({"block": pa.array([group["block"][0].as_py()] * len(n_best), pa.int64()), "place": pa.array(np.arange(len(n_best))),
                         "n_best": pa.array(n_best), "count_sum": pa.array(count_sum)})

    told = aligned.postings.join(aligned.pairs().select("pair", "links", "best"), "pair").select("block", "plane", "n", "bitmap", "links", "best")
    scores = told.groupBy("block").applyInArrow(send_back, "block long, place long, n_best long, count_sum long")
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return aligned.documents.join(scores, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), zero("n_best"), zero("count_sum"), "groups_sha256")
