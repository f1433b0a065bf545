"""Language identification by compression.

A text compresses best with a dictionary of its own language. For every labelled language,
excerpts of labelled texts form a raw-content zstandard dictionary; a text is compressed
whole with each of them and gets the language with the smallest result. When the runner-up
is close the decision is marked as rejected.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_LETTER = regex.compile(r"\p{L}")
_LEVEL = -2  # fast levels look for few, long matches, which separates languages best
_BLOCK = 1 << 15  # later blocks of a long text see the dictionary again, not only the text


def letters_only(text: str) -> bytes:
    return _NOT_LETTERS.sub(" ", text.lower()).strip().encode()


def learn_dictionaries(labelled: DataFrame, excerpts: int = 256, excerpt_chars: int = 512) -> dict[str, tuple[bytes, float]]:
    """Language -> (dictionary, share of the labelled texts), for every language in ``lang``.

    The dictionaries come from a bounded sample: at most ``excerpts`` excerpts per language,
    picked by hash among all labelled texts. Rows with a null language, or without a letter in the text, teach nothing.
    """
    rows = labelled.where("lang is not null").where(F.col("text").rlike(r"\p{L}")).select("lang", "text")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    draw = F.xxhash64("text")
    start = F.pmod(draw, F.greatest(F.length("text") - excerpt_chars, F.lit(1))) + 1
    picked = (rows.select("lang", F.pmod(F.shiftright(draw, 20), F.lit(excerpts)).alias("slot"),
                      F.struct(draw.alias("draw"), F.substring("text", start, F.lit(excerpt_chars)).alias("excerpt")).alias("e"))
              .groupBy("lang", "slot").agg(F.min("e").alias("e")).select("lang", "slot", "e.excerpt"))
    found: dict[str, list[bytes]] = {}
    for row in sorted(picked.collect()):
        found.setdefault(row.lang, []).append(letters_only(row.excerpt))
    total = sum(sizes.values())
    return {lang: (b" ".join(texts), sizes[lang] / total) for lang, texts in found.items()}


class _Classifier:
    def __init__(self, dictionaries: dict[str, tuple[bytes, float]]):
        import zstandard
        self.languages = sorted(dictionaries)
        self.compressors, self.prior = [], []
        for lang in self.languages:
            content, share = dictionaries[lang]
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=_LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(level=_LEVEL, dict_data=known, write_content_size=False))
            self.prior.append(-math.log2(share) / 8)

    def sizes(self, text: str) -> list[float] | None:
        """Compressed bytes per language, with the language's rarity counted as extra bytes.
        None for a text without a letter; other numerals like ½ or Ⅶ are none."""
        if not _LETTER.search(text):
            return None
        data = letters_only(text)
        blocks = [data[i:i + _BLOCK] for i in range(0, len(data), _BLOCK)]
        return [p + sum(len(c.compress(b)) for b in blocks) for c, p in zip(self.compressors, self.prior)]


def identify_language(docs: DataFrame, dictionaries: dict[str, tuple[bytes, float]], min_margin: float = 0.01) -> DataFrame:
    """``doc_id``, lang_pred, score, margin and rejected for every row of ``docs``.

    lang_pred is the best learned language; ``und`` (score 0) for a null text, one without a
    letter, or if no language was learned. score is the share of the best language when every
    byte saved halves the others' weight. margin is the size advantage over the runner-up,
    relative to the best size; below ``min_margin`` the decision is marked ``rejected``. Only
    the text is looked at. The sizes tie: the first language in alphabetical order wins.
    """
    def classify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classifier = _Classifier(dictionaries)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                sizes = classifier.sizes(text) if text and classifier.languages else None
                if sizes is None:
                    rows.append((UNDETERMINED, 0.0, 0.0, True))
                    continue
                best, *others = sorted(sizes)
                margin = (others[0] - best) / best if others else 1.0
                rows.append((classifier.languages[sizes.index(best)],
                             1 / (1 + sum(2.0 ** -min(x - best, 900.0) for x in others)), margin, margin < min_margin))
            yield pd.DataFrame({"doc_id": batch["doc_id"]}).join(
                pd.DataFrame(rows, columns=["lang_pred", "score", "margin", "rejected"], index=batch.index))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        classify, "doc_id long, lang_pred string, score double, margin double, rejected boolean")
