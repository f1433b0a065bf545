"""Quality rules for documents: simple counts and a perplexity band per language.

The language model is a character n-gram model inside words with interpolated, modified
Kneser-Ney smoothing. Spark counts the n-grams and computes the probabilities; the result is
kept as sorted arrays of n-gram hashes, or in tables if it is too large for every task. A text
whose perplexity lies far outside that of other texts of its language, above (noise, shouting,
tables) or below (endless repeats of common strings), is rejected.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import WHITE_SPACE, broadcast_up_to, keep_rows, row_hash, store, store_in_small_batches, utf8

ORDER = 4
NO_LANGUAGE = ""
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
_SYMBOLS = b"#*$%&|<>"
_NOT_FIRST_BYTES = bytes(range(0x80, 0xC0)) + WHITE_SPACE  # all but the first byte of each word character
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FLUSH = 500_000
_MAX_WORDS = 1_000_000  # distinct words a worker keeps; three word numbers fit in 63 bits


def _symbols(text: bytes) -> int:
    return len(text) - len(text.translate(None, _SYMBOLS))


def _word_ngrams(words: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all n-grams of the words, one in a row, and how many each word has.

    A word is preceded by order - 1 spaces and followed by one, so it has one n-gram for each of
    its characters and one for its end. The character U+0000 counts as U+0001.
    """
    texts = [w.decode("utf-8", "replace").replace("\0", "\1") for w in words]
    pad = " " * (order - 1)
    joined = np.array([pad + (" " + pad).join(texts) + " "]).view(np.uint32)
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(sizes + order - 1) - sizes - order + 1
    last = np.flatnonzero(np.arange(len(joined)) - np.repeat(starts, sizes + order - 1) >= order - 1)
    return joined[last[:, None] + np.arange(1 - order, 1)], sizes


def count_ngrams(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """lang, gram and n: n-grams of characters in words. Null languages count as one language of their
    own. The model is one of good text: texts with more than one symbol in 50 characters teach it
    nothing, since noise that is counted no longer surprises it. They are judged like all others."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = {}

        def grams() -> Iterator[pa.RecordBatch]:
            for lang, met in words.items():
                if met:
                    found, sizes = _word_ngrams(list(met), order)
                    _, first, which = np.unique(_hash(found, 0), return_index=True, return_inverse=True)
                    n = np.bincount(which, np.repeat(np.array(list(met.values())), sizes)).astype(np.int64)
                    texts = np.ascontiguousarray(found[first]).view(f"U{order}").ravel().tolist()
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(texts, pa.string()), pa.array(n)], ["lang", "gram", "n"])
            words.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if 50 * _symbols(text) <= len(text):
                    words.setdefault(lang, Counter()).update(text.split())
                    if len(words[lang]) > _FLUSH:
                        yield from grams()
        yield from grams()

    return (docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), utf8("text").alias("text"))
            .mapInArrow(count, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def _discounted(grams: DataFrame, counts_of_counts: DataFrame) -> DataFrame:
    """Adds the context, what is left of each count after its discount, and the context's total."""
    some = lambda n: F.greatest(F.col(n), F.lit(1))
    y = F.greatest("c1", F.lit(1)) / (some("c1") + 2 * F.col("c2"))
    discount = lambda k: F.greatest(F.lit(0.1), F.least(F.lit(k - 0.1), k - (k + 1) * y * F.col(f"c{k + 1}") / some(f"c{k}")))
    by_context = Window.partitionBy("lang", "context")
    return (grams.join(F.broadcast(counts_of_counts), "lang")
            .withColumn("kept", F.col("n") - F.when(F.col("n") == 1, discount(1)).when(F.col("n") == 2, discount(2)).otherwise(discount(3)))
            .withColumn("context", F.expr("substring(gram, 1, length(gram) - 1)"))
            .withColumn("total", F.coalesce("total", F.sum("n").over(by_context)))
            .withColumn("left_over", 1 - F.sum("kept").over(by_context) / F.col("total"))
            .drop("c1", "c2", "c3", "c4"))


def _counts_of_counts(grams: DataFrame) -> DataFrame:
    return grams.groupBy("lang").agg(*(F.count_if(F.col("n") == k).alias(f"c{k}") for k in (1, 2, 3, 4)))


def fit_ngram_model(docs: DataFrame, order: int = ORDER, max_ngrams: int = 1_000_000) -> NgramModel | NgramTables:
    """Count the texts of ``docs`` (lang, text) and compute the model of all their n-grams; see ``count_ngrams``.

    A model of up to ``max_ngrams`` n-grams is sent to every task. A larger one stays in tables, which
    ``measure`` joins with the words of the texts; both give the same perplexity.
    """
    grams = store(count_ngrams(docs, order).withColumn("total", F.lit(None).cast("long")), "char-ngrams")
    levels = []
    for _ in range(order):
        level = _discounted(grams, _counts_of_counts(grams)).select(
            "lang", "gram", "context", (F.col("kept") / F.col("total")).alias("own"), F.greatest("left_over", F.lit(1e-9)).alias("left_over"))
        levels.insert(0, store(level, "ngram-shares"))
        grams = (grams.groupBy("lang", F.expr("substring(gram, 2)").alias("gram")).agg(F.count("*").alias("n"))
                 .withColumn("total", F.lit(None).cast("long")))
    if sum(level.count() for level in levels) > max_ngrams:
        return NgramTables(levels)
    return NgramModel.from_levels([level.drop("context").toArrow().to_pandas() for level in levels])


@dataclass
class NgramTables:
    """A model that is too large to send: for each order, the n-grams' own shares and what their contexts leave."""
    levels: list[DataFrame]

    def _probability(self, grams: DataFrame, order: int) -> DataFrame:
        """Adds p, the probability of the last character after the others, to distinct (lang, gram)."""
        if order == 0:
            sizes = self.levels[0].groupBy("lang").agg((1 / (F.count("*") + 1)).alias("p"))
            return grams.join(sizes, "lang", "left").fillna(0.01, ["p"])
        level = self.levels[order - 1]
        shorter = grams.withColumn("context", F.expr(f"substring(gram, 1, {order - 1})")).withColumn("rest", F.expr("substring(gram, 2)"))
        lower = self._probability(shorter.select("lang", F.col("rest").alias("gram")).distinct(), order - 1)
        return (shorter.join(level.select("lang", "gram", "own"), ["lang", "gram"], "left")
                .join(level.select("lang", "context", "left_over").dropDuplicates(["lang", "context"]), ["lang", "context"], "left")
                .join(lower.withColumnRenamed("gram", "rest"), ["lang", "rest"])
                .select("lang", "gram", (F.coalesce("own", F.lit(0)) + F.coalesce("left_over", F.lit(1)) * F.col("p")).alias("p")))

    def perplexity(self, texts: DataFrame) -> DataFrame:
        """row_hash, lang and log_perplexity of all ``texts`` (row_hash, lang, text) with a word."""
        order = len(self.levels)

        def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, text in enumerate(batch.column(2).to_pylist()):
                    met = Counter(text.split())
                    row = batch.slice(i, 1).take(pa.array([0] * len(met), pa.int64()))
                    yield pa.RecordBatch.from_arrays([row.column(0), row.column(1), pa.array(list(met), pa.binary()), pa.array(list(met.values()), pa.int64())],
                                                     ["row_hash", "lang", "word", "times"])

        def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, 1000):
                    part = batch.slice(start, 1000)
                    found, sizes = _word_ngrams(part.column(2).to_pylist(), order)
                    of = part.select(["lang", "key"]).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
                    texts = np.ascontiguousarray(found).view(f"U{order}").ravel().tolist()
                    yield pa.RecordBatch.from_arrays([*of.columns, pa.array(texts, pa.string())], ["lang", "key", "gram"])

        every = store(texts.select("row_hash", "lang", "text").mapInArrow(words, "row_hash long, lang string, word binary, times long")
                      .withColumn("key", F.xxhash64("word")), "text-words")
        grams = store(every.groupBy("lang", "key").agg(F.first("word").alias("word")).select("lang", "key", "word")
                      .mapInArrow(split, "lang string, key long, gram string").groupBy("lang", "key", "gram").agg(F.count("*").alias("n")), "word-ngrams")
        known = self._probability(grams.select("lang", "gram").distinct(), order)
        surprise = grams.join(known, ["lang", "gram"]).groupBy("lang", "key").agg(
            (-F.sum(F.col("n") * F.log10("p")) / F.sum("n")).alias("surprise"))
        return every.join(surprise, ["lang", "key"]).groupBy("row_hash", "lang").agg(
            (F.sum(F.col("times") * F.col("surprise")) / F.sum("times")).alias("log_perplexity"))


def _hash(characters: np.ndarray, salt: int) -> np.ndarray:
    """64-bit hashes of the rows of a matrix of code points."""
    h = np.full(len(characters), (salt * 0x2545F4914F6CDD1D + 1) % 2**64, np.uint64)
    for column in characters.T:
        h = (h ^ column.astype(np.uint64)) * _MIX
        h ^= h >> np.uint64(29)
    return h


@dataclass
class NgramModel:
    """For each order: sorted hashes of n-grams with log10 probabilities, and of contexts with
    the log10 of what they leave to the next lower order."""
    languages: dict[str, int]
    characters: np.ndarray  # log10 of a uniform character's probability, by language
    ngrams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def from_levels(cls, levels: list[pd.DataFrame]) -> NgramModel:
        names = sorted(set(levels[0]["lang"])) if levels else []
        languages = {lang: i for i, lang in enumerate(names)}
        sizes = levels[0].groupby("lang").size() if names else {}
        model = cls(languages, np.array([-math.log10(sizes[lang] + 1) for lang in names] + [-2.0]), [], [])
        for order, level in enumerate(levels, 1):
            grams = np.array(level["gram"].tolist(), f"U{order}").view(np.uint32).reshape(len(level), order)
            lang = level["lang"].map(languages).to_numpy(np.int64)
            lower = model.log10(grams, lang) if order > 1 else model.characters[lang]
            own, left = level["own"].to_numpy(float), np.maximum(level["left_over"].to_numpy(float), 1e-9)
            keys, contexts = model._keys(grams, lang, order), model._keys(grams[:, :-1], lang, order)
            for table, k, v in ((model.ngrams, keys, np.log10(own + left * 10 ** lower)), (model.contexts, contexts, np.log10(left))):
                k, first = np.unique(k, return_index=True)
                table.append((k, v[first]))
        return model

    @staticmethod
    def _keys(characters: np.ndarray, lang: np.ndarray, order: int) -> np.ndarray:
        return _hash(np.column_stack([lang + 1, characters]), order)

    @staticmethod
    def _find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, missing: np.ndarray | float) -> np.ndarray:
        hashes, values = table
        if not len(hashes):
            return np.broadcast_to(missing, keys.shape)
        at = np.minimum(np.searchsorted(hashes, keys), len(hashes) - 1)
        return np.where(hashes[at] == keys, values[at], missing)

    def log10(self, characters: np.ndarray, lang: np.ndarray) -> np.ndarray:
        """log10 probability of each row's last character after the others."""
        result = self.characters[lang]
        for order in range(1, min(characters.shape[1], len(self.ngrams)) + 1):
            part = characters[:, -order:]
            left = self._find(self.contexts[order - 1], self._keys(part[:, :-1], lang, order), 0.0)
            result = self._find(self.ngrams[order - 1], self._keys(part, lang, order), left + result)
        return result

    def words(self, words: list[bytes], lang: str) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability and number of characters (its end included) of each word."""
        grams, sizes = _word_ngrams(words, max(len(self.ngrams), 1))
        found = self.log10(grams, np.full(len(grams), self.languages.get(lang, -1)))
        return np.add.reduceat(found, np.cumsum(sizes) - sizes), sizes


class _ScoredWords:
    """The words of one language that a task has met: their numbers and scores."""

    def __init__(self, model: NgramModel, lang: str):
        self.model, self.lang, self.numbers = model, lang, {}
        self.log10, self.sizes = np.zeros(1 << 12), np.zeros(1 << 12, np.int64)

    def look_up(self, words: list[bytes]) -> np.ndarray:
        at = np.fromiter(map(self.numbers.get, words, itertools.repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(at < 0)
        if len(missing):
            met = [words[i] for i in missing.tolist()]
            new = list(dict.fromkeys(met))
            first, last = len(self.numbers), len(self.numbers) + len(new)
            while last > len(self.sizes):
                self.log10, self.sizes = np.resize(self.log10, 2 * len(self.log10)), np.resize(self.sizes, 2 * len(self.sizes))
            self.log10[first:last], self.sizes[first:last] = self.model.words(new, self.lang)
            self.numbers.update(zip(new, range(first, last)))
            at[missing] = [self.numbers[w] for w in met]
        return at


def _repeated_words(numbers: np.ndarray) -> int:
    """Words that stand in a window of three words which occurs twice or more."""
    if len(numbers) < 4:
        return 0
    if numbers.max() < 1 << 21:
        windows = (numbers[:-2] << 42) | (numbers[1:-1] << 21) | numbers[2:]
    else:  # a text of more than a million different words
        windows = np.unique(np.column_stack([numbers[:-2], numbers[1:-1], numbers[2:]]), axis=0, return_inverse=True)[1].ravel()
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    repeated = twice[np.minimum(np.searchsorted(twice, windows), len(twice) - 1)] == windows
    covered = np.zeros(len(numbers), bool)
    for shift in range(3):
        covered[shift:shift + len(windows)] |= repeated
    return int(covered.sum())


def _blocks(rows: list[int], texts: list[bytes], size: int = 1_000_000) -> Iterator[list[int]]:
    """The rows in blocks of about ``size`` bytes of text."""
    block, held = [], 0
    for i in rows:
        block.append(i)
        held += len(texts[i])
        if held > size:
            yield block
            block, held = [], 0
    if block:
        yield block


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(docs: DataFrame, model: NgramModel | NgramTables) -> DataFrame:
    """Counts and perplexity of every row of ``docs`` (doc_id, lang, text), with its row_hash.

    Words are runs of anything but ASCII white space; word_chars are their code points;
    n_symbols counts ``#*$%&|<>``; n_dup_lines counts lines with a word that equal an earlier
    line. log_perplexity is the mean over words of -log10 probability per character, a word's end
    included; as words weigh the same, one long key or address does not mark a text. A null
    text has no words and a null perplexity.
    """
    tables = model if isinstance(model, NgramTables) else None
    shared = docs.sparkSession.sparkContext.broadcast(NgramModel.from_levels([]) if tables else model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, _ScoredWords] = {}
        for batch in batches:
            rows: list[tuple] = [()] * batch.num_rows
            texts = batch.column(3).to_pylist()
            by_lang: dict[str, list[int]] = {}
            for i, lang in enumerate(batch.column(2).to_pylist()):
                by_lang.setdefault(lang, []).append(i)
            for lang, block in ((lang, block) for lang, own in by_lang.items() for block in _blocks(own, texts)):
                if sum(len(k.numbers) for k in known.values()) > _MAX_WORDS:
                    known.clear()
                scored = known.get(lang) or known.setdefault(lang, _ScoredWords(shared.value, lang))
                words = [texts[i].split() for i in block]
                every = scored.look_up(list(itertools.chain.from_iterable(words)))
                surprise, end = -scored.log10[every] / scored.sizes[every], 0
                for i, own in zip(block, words):
                    start, end, text = end, end + len(own), texts[i]
                    lines = [line for line in text.split(b"\n") if line.strip()]
                    rows[i] = (len(own), len(text.translate(None, _NOT_FIRST_BYTES)), _symbols(text), len(lines) - len(set(lines)),
                               _repeated_words(every[start:end]), float(surprise[start:end].mean()) if own else None)
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5], pa.float64())],
                ["doc_id", "row_hash", "lang", *COUNTS, "log_perplexity"])

    texts = docs.select(F.col("doc_id").cast("long"), row_hash(docs).alias("row_hash"),
                        F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), utf8("text").alias("text"))
    measured = texts.mapInArrow(scan, "doc_id long, row_hash long, lang string, " + ", ".join(f"{c} long" for c in COUNTS) + ", log_perplexity double")
    if not tables:
        return measured
    return measured.drop("log_perplexity").join(tables.perplexity(texts), ["row_hash", "lang"], "left").select(measured.columns)


def judge(measured: DataFrame, above: float = 4.0, below: float = 2.0) -> DataFrame:
    """Adds base_failed, the language's band (low, high) and kept.

    base_failed: fewer than 50 words, or more than half of them in repeated windows. The
    perplexity of a kept text is at most ``above`` times the third quartile of its language and
    at least the first quartile divided by ``below``; quartiles are those of the texts that pass
    the base rules. A language without such texts has no band and rejects nothing more.
    """
    measured = measured.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    quartile = F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000)
    bands = measured.where(~F.col("base_failed")).groupBy("lang").agg(quartile.alias("q")).select(
        "lang", (F.col("q")[0] - math.log10(below)).alias("low"), (F.col("q")[1] + math.log10(above)).alias("high"))
    inside = F.coalesce(F.col("log_perplexity").between(F.col("low"), F.col("high")), F.lit(True))
    return measured.join(broadcast_up_to(store(bands, "bands"), 10_000), "lang", "left").withColumn("kept", ~F.col("base_failed") & inside)


def judge_documents(docs: DataFrame) -> DataFrame:
    """The counts, the perplexity and the verdict of every row of ``docs`` (doc_id, lang, text)."""
    return judge(store_in_small_batches(measure(docs, fit_ngram_model(docs)), "text-measures"))


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs``, with all its columns, without the rows whose verdict is against them."""
    return keep_rows(docs, judge_documents(docs))
