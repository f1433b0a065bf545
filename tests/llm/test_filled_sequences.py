"""Padding-free packing against the plain tokenizer and a plain first-fit."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tallyspark.llm import encoding, filled_sequences

WORDS = "river stone quiet market lantern copper willow harbour thunder meadow saffron ladder".split()


def test_tournament_tree_finds_the_first_sequence_with_room():
    draw = random.Random(4)
    for n in (1, 2, 7, 200):
        lengths = np.array([draw.randrange(1, 101) for _ in range(n)])
        room, expected = [], {}
        for i in sorted(range(n), key=lambda i: -lengths[i]):
            first = next((b for b, free in enumerate(room) if free >= lengths[i]), len(room))
            if first == len(room):
                room.append(100)
            room[first] -= lengths[i]
            expected[i] = first
        assert filled_sequences.first_fit_decreasing(lengths, 100).tolist() == [expected[i] for i in range(n)]


@pytest.mark.parametrize("group_bytes", [3_000, 10_000_000])
def test_every_token_once_and_no_padding(spark, group_bytes):
    from tokenizers import Tokenizer
    draw = random.Random(1)
    texts = [" ".join(draw.choices(WORDS, k=draw.choice([0, 3, 40, 90]))) for _ in range(80)]
    texts += [None, "", texts[5], " ".join(draw.choices(WORDS, k=3000)), "né <|endoftext|> x"]
    rows = [(i, t, "extra", i) for i, t in enumerate(texts)] + [(3, texts[3], None, None), (None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, start long").repartition(3)
    found = filled_sequences.fill_with_documents(docs, capacity=64, group_bytes=group_bytes).collect()

    plain = Tokenizer.from_file(encoding.default_tokenizer_path())
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, len(ids), i, t) for i, t in enumerate(ids))
    met, sequences = Counter(), {}
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and zlib.crc32(r.ids) == r.ids_crc32
        met.update((r.doc_id, r.doc_tokens, r.start + i, t) for i, t in enumerate(ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert met == expected
    short = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0
        short += end < 64
    if group_bytes > 1e6:
        assert short == bin(sum(expected.values()) % 64).count("1")


def test_empty_table(spark):
    assert filled_sequences.fill_with_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
