"""Token alignment against whole texts encoded and linked one by one."""

import hashlib
import os
import random
from collections import Counter

import pytest

from tallyspark.llm import alignment

WORDS = "river stone quiet, market lantern copper. willow harbour thunder -- meadow saffron 1234 ladder's été über".split()


def byte_level():
    """The letters of byte-level vocabularies, by the bytes they stand for."""
    visible = [b for b in range(256) if chr(b).isprintable() and chr(b) not in " \xad"]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def expected(texts):
    """Per text: groups as written in the digest, tokens of either kind, and links."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/{alignment.BYTE_FILE}")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/{alignment.PIECE_FILE}")
    byte_of, found = byte_level(), []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            found.append(("", 0, 0, []))
            continue
        ends = lambda parts: [sum(map(len, parts[:i + 1])) for i in range(len(parts))]
        ends_a, ends_b = ends(bytes_a), ends(bytes_b)
        links = [(a[i], b[j]) for i, x in enumerate(ends_a) for j, y in enumerate(ends_b) if x == y]
        groups, start = [], 0
        for end in sorted({*ends_a} & {*ends_b}):
            inside = lambda ids, at: ",".join(str(t) for t, e in zip(ids, at) if start < e <= end)
            groups.append(f"{inside(a, ends_a)}|{inside(b, ends_b)}")
            start = end
        found.append((";".join(groups), len(a), len(b), links))
    return found


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    made = [" ".join(draw.choices(WORDS, k=draw.choice([1, 5, 60]))) for _ in range(50)]
    odd = [None, "", " ", "  a", "a ", "a  b", "a\n\nb \n c", "\ta　 b", "▁", "a ▁b", "<|endoftext|> <s> </s> <unk> <0x41>", "नमस्ते \U0001f600\U0001f600 x",
           "\0 a\0b", "naïve été", "ﬁ ½ Å", "=" * 300 + " " + "-" * 77, "ab" * 2000, "x\xa0 y\x85 z \x1c w", made[3]]
    return made + odd


def test_documents_and_pairs_equal_brute_force(spark, texts, monkeypatch):
    rows = [(i, t, i, "x") for i, t in enumerate(texts)] + [(3, texts[3], None, None), (None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair long, bitmap string").repartition(3)
    aligned = alignment.align(docs)
    truth = expected([r[1] or "" for r in rows])
    counts = Counter(link for *_, links in truth for link in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    wanted = Counter((r[0], a, b, len(links), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
                      groups and hashlib.sha256(groups.encode()).hexdigest()) for r, (groups, a, b, links) in zip(rows, truth))
    found = Counter(tuple(r) for r in alignment.score_documents(aligned).collect())
    assert found == wanted
    in_documents = Counter(x for *_, links in truth for x in {*links})
    pairs = {(r.a_id, r.b_id): (r.documents, r.links, r.best) for r in aligned.pairs().collect()}
    assert pairs == {x: (in_documents[x], n, n == most[x[1]]) for x, n in counts.items()}


def test_long_texts_are_aligned_in_parts(texts, monkeypatch):
    words = alignment.AlignedWords(os.environ["TOKENIZER_DIR"])
    text = " ".join(t for t in texts if t and "▁" not in t).encode()
    whole = alignment.align_text(text, words)
    monkeypatch.setattr(alignment, "_PART", 40)
    parts = alignment.align_text(text, words)
    assert whole[0] > 1000 and whole[:4] == parts[:4] and whole[5].sum() == parts[5].sum()


def test_empty_table(spark):
    aligned = alignment.align(spark.createDataFrame([], "doc_id long, text string"))
    assert alignment.score_documents(aligned).count() == 0 and aligned.pairs().count() == 0
