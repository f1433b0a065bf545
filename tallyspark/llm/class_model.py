"""A Brown-style class bigram language model.

Every token belongs to one class. The model multiplies the probability of a class after the
class before it with the probability of the word within its class:

    P(w | v) = P(c(w) | c(v)) * P(w | c(w))

Classes come from exchange clustering: words move to the class that raises the likelihood most.
It begins on the driver with the few hundred most frequent words and, for all others, groups that
share a word ending, since their bigram counts fill a matrix whose size does not depend on the
corpus. Then Spark counts the classes before and after each of some hundred thousand words, and
each of them moves to the class that suits its own neighbours best. What is rarer still, unseen words
too, has the class of its ending, so every word has one, whatever the vocabulary.
Word counts do grow with the corpus: they stay a distributed table and are joined to the texts.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import split_words, store, utf8

END = b"\n"  # ends each text; no word contains white space
_ENDING = 3  # bytes of a word that name its group
_FLUSH = 500_000
_SLICE = 4_096  # units whose neighbours are summed together
_WORDS_TOGETHER = 100_000  # of one or many texts that a task looks at together


@dataclass
class ClassModel:
    """``words``: stored table of word and n. The rest is bounded by the unit and head sizes."""
    words: DataFrame
    tokens: int
    types: int
    discount: float
    head: dict[bytes, tuple[int, int]]  # frequent words: count, class
    endings: dict[bytes, int]  # class of all other words with this ending
    other: int  # class of the rest
    transitions: np.ndarray  # log10 P(class | class before)
    class_tokens: np.ndarray  # log10 of the tokens in each class


def _tokens(text: bytes) -> Iterator[list[bytes]]:
    """The text's words in lower case, and END after the last; of a long text, a part at a time."""
    held = None
    for words in split_words(text.lower()):
        if held is not None:
            yield held
        held = words
    yield [*held, END]


def count_words(docs: DataFrame) -> DataFrame:
    """word (binary) and n over all texts, each text ended by END."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        flush = lambda: pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                for tokens in _tokens(text.as_py()):
                    seen.update(tokens)
                    if len(seen) > _FLUSH:
                        yield flush()
                        seen.clear()
        if seen:
            yield flush()

    return docs.select(utf8("text").alias("text")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _units(words: list[bytes], frequent: dict[bytes, int], endings: dict[bytes, int], other: int) -> np.ndarray:
    """Unit of each word: its own, that of its ending, or ``other``."""
    units = np.fromiter(map(frequent.get, words, itertools.repeat(-1)), np.int64, len(words))
    rare = np.flatnonzero(units < 0)
    units[rare] = [endings.get(words[i][-_ENDING:], other) for i in rare.tolist()]
    return units


def _classes_of(tokens: list[bytes], numbered: Callable[[list[bytes]], np.ndarray], class_of: np.ndarray) -> np.ndarray:
    return class_of[numbered(tokens)]


def _read_units(batches: Iterator[pa.RecordBatch], number: Callable[[list[bytes]], np.ndarray]) -> Iterator[np.ndarray]:
    """Numbers of all tokens in a row, END first; about ``_WORDS_TOGETHER`` at a time, each part
    beginning with the last number of the one before."""
    held, last = [END], np.zeros(0, np.int64)
    for batch in batches:
        for text in batch.column(0):
            for tokens in _tokens(text.as_py()):
                held += tokens
                if len(held) > _WORDS_TOGETHER:
                    found = np.concatenate([last, number(held)])
                    yield found
                    held, last = [], found[-1:]
    yield np.concatenate([last, number(held)]) if held else last


def count_pairs(docs: DataFrame, number: Callable[[list[bytes]], np.ndarray], size: int) -> np.ndarray:
    """How often number v follows number u, as a matrix; ``number`` gives each word's, below ``size``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        for u in _read_units(batches, number):
            pairs += np.bincount(u[:-1] * size + u[1:], minlength=size * size)
        used = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(pairs[used])], ["pair", "n"])

    rows = (docs.select(utf8("text").alias("text")).mapInArrow(count, "pair long, n long")
            .groupBy("pair").agg(F.sum("n").alias("n")).toPandas())
    matrix = np.zeros(size * size)
    matrix[rows["pair"].to_numpy(np.int64)] = rows["n"]
    return matrix.reshape(size, size)


def move_to_best_class(docs: DataFrame, number: Callable[[list[bytes]], np.ndarray], class_of: np.ndarray, joint: np.ndarray) -> np.ndarray:
    """The class of each unit that suits the classes before and after it best, all others staying put.

    ``joint`` counts class pairs under ``class_of``. Tasks add up neighbours in a matrix of units and
    classes and send it on in slices, so each slice's units are summed and decided on together.
    """
    classes = len(joint)
    log_next = np.log((joint + 1 / classes) / (joint.sum(1, keepdims=True) + 1))
    log_tokens = np.log(joint.sum(0) + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        beside = np.zeros(len(class_of) * 2 * classes, np.int32)
        for u in _read_units(batches, number):
            c = class_of[u]
            np.add.at(beside, u[1:] * 2 * classes + c[:-1], 1)
            np.add.at(beside, u[:-1] * 2 * classes + classes + c[1:], 1)
        for i, first in enumerate(range(0, len(beside), _SLICE * 2 * classes)):
            part = beside[first:first + _SLICE * 2 * classes]
            used = np.flatnonzero(part)
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int64()), pa.array([used.astype("<u4").tobytes()], pa.binary()),
                                              pa.array([part[used].astype("<u4").tobytes()], pa.binary())], ["slice", "at", "n"])

    def choose(table: pa.Table) -> pa.Table:
        beside = np.zeros(_SLICE * 2 * classes)
        for at, n in zip(table["at"].to_pylist(), table["n"].to_pylist()):
            beside[np.frombuffer(at, "<u4")] += np.frombuffer(n, "<u4")
        before, after = np.moveaxis(beside.reshape(_SLICE, 2, classes), 1, 0)
        gain = before @ log_next + after @ log_next.T - before.sum(1, keepdims=True) * log_tokens
        gain[:, 0] = -np.inf  # the class of END
        met = np.flatnonzero(before.sum(1))
        return pa.table({"unit": pa.array(met + table["slice"][0].as_py() * _SLICE), "class": pa.array(gain[met].argmax(1))})

    moved = (docs.select(utf8("text").alias("text")).mapInArrow(count, "slice long, at binary, n binary")
             .groupBy("slice").applyInArrow(choose, "unit long, class long").toPandas())
    result = class_of.copy()
    result[moved["unit"].to_numpy(np.int64)] = moved["class"]
    result[0] = 0
    return result


def exchange(pairs: np.ndarray, classes: int, fixed: int = 1, sweeps: int = 12) -> np.ndarray:
    """Class of each unit. The first ``fixed`` units keep classes of their own.

    One after the other, units move to the class where the class bigram likelihood is highest
    (a tie goes to the first such class), until a sweep moves fewer than one in 500.
    """
    entropy = lambda x: x * np.log(np.maximum(x, 1))
    n = len(pairs)
    assigned = np.minimum(np.arange(n), fixed + np.arange(n) % max(1, classes - fixed))
    member = np.zeros((n, classes))
    member[np.arange(n), assigned] = 1
    after, before = pairs @ member, pairs.T @ member  # tokens of each class after and before each unit
    joint = member.T @ after
    every = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for u in range(fixed, n):
            old, own = assigned[u], pairs[u, u]
            right, left = after[u].copy(), before[u].copy()
            right[old] -= own
            left[old] -= own
            joint[old] -= right
            joint[:, old] -= left
            joint[old, old] -= own
            rows, columns = joint.sum(1), joint.sum(0)
            # The change of the likelihood if u joins class k: row k, column k, their crossing, and the margins.
            gain = (entropy(joint + right) - entropy(joint)).sum(1) + (entropy(joint + left[:, None]) - entropy(joint)).sum(0)
            cross = joint[every, every]
            gain += entropy(cross + right + left + own) - entropy(cross + right) - entropy(cross + left) + entropy(cross)
            gain -= entropy(rows + right.sum() + own) - entropy(rows) + entropy(columns + left.sum() + own) - entropy(columns)
            gain[:fixed] = -np.inf
            new = int(gain.argmax())
            joint[new] += right
            joint[:, new] += left
            joint[new, new] += own
            if new != old:
                moved += 1
                assigned[u] = new
                after[:, old] -= pairs[:, u]
                after[:, new] += pairs[:, u]
                before[:, old] -= pairs[u]
                before[:, new] += pairs[u]
        if moved * 500 < n:
            break
    return assigned


def most_frequent(words: DataFrame, most: int) -> pd.DataFrame:
    """The most frequent words, at most ``most``, by falling count. Words that are as frequent as
    the first one too many stay out, too.

    How frequent a word must be is read from a histogram of counts: first by their size, then exact
    where the limit lies. So only the words asked for go to the driver.
    """
    def limit(bins: list, above: int) -> tuple[float, int]:
        for value, count in sorted(bins, reverse=True):
            if above + count > most:
                return value, above
            above += count
        return 0, above

    size = F.floor(F.log2("n") * 8)
    edge, above = limit([tuple(r) for r in words.groupBy(size.alias("size")).count().collect()], 0)
    least, _ = limit([tuple(r) for r in words.where(size == edge).groupBy("n").count().collect()], above)
    found = words.where((size > edge) | (size == edge) & (F.col("n") > least)).toPandas()
    found["word"] = [bytes(w) for w in found["word"]]
    return found.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)


def train(docs: DataFrame, classes: int = 48, frequent_words: int = 768, ending_groups: int = 255,
          head_words: int = 200_000, sweeps: int = 1) -> ClassModel:
    """Learn from the texts of ``docs``. A null text is an empty one.

    In each of ``sweeps``, all frequent words move to their best class at once; two passes over the texts.
    ``head_words`` bounds the words that get classes by their own neighbours, and whose counts and
    classes are sent to every task. An empty table gives a model that knows only the end token's class.
    """
    words = store(count_words(docs), "word-counts")
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("types"),
                       F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).first()
    top = most_frequent(words.where(F.col("word") != F.lit(END)), head_words)
    frequent = {END: 0} | {w: i for i, w in enumerate(top["word"][:frequent_words], 1)}
    ending = F.expr(f"substring(word, greatest(length(word) - {_ENDING} + 1, 1), {_ENDING})")
    others = words.where(F.col("n") <= int(top["n"].iloc[min(frequent_words, len(top)) - 1])) if len(top) else words.where(F.col("word") != F.lit(END))
    groups = others.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "ending").limit(ending_groups).collect()
    rank = {bytes(r.ending): i for i, r in enumerate(groups)}
    shift = lambda first: {e: first + i for e, i in rank.items()}
    spark = docs.sparkSession

    # On the driver: classes of the most frequent words and of the endings.
    endings, units = shift(len(frequent)), len(frequent) + len(rank) + 1
    pairs = count_pairs(docs, partial(_units, frequent=frequent, endings=endings, other=units - 1), units)
    classes = min(classes, units)
    assigned = exchange(pairs, classes)
    joint = np.zeros((classes, classes))
    np.add.at(joint, (assigned[:, None], assigned[None, :]), pairs)

    # On Spark: all words of the head begin with these classes and move to their own.
    number = {END: 0} | {w: i for i, w in enumerate(top["word"], 1)}
    endings = shift(len(number))
    other = len(number) + len(rank)
    start = [assigned[frequent[w]] if w in frequent else assigned[len(frequent) + rank[w[-_ENDING:]]] if w[-_ENDING:] in rank else assigned[-1] for w in number]
    class_of = np.concatenate([np.array(start, np.int64), assigned[len(frequent):]])
    known = spark.sparkContext.broadcast((number, endings))
    numbered = lambda tokens: _units(tokens, *known.value, other)
    for _ in range(sweeps):
        class_of = move_to_best_class(docs, numbered, class_of, joint)
        joint = count_pairs(docs, partial(_classes_of, numbered=numbered, class_of=class_of), classes)

    share = (joint.sum(0) + 1) / (joint.sum() + classes)
    transitions = np.log10((joint + share) / (joint.sum(1, keepdims=True) + 1))
    ends = words.where(F.col("word") == F.lit(END)).select("n").first()
    head = {w: (int(n), int(c)) for w, n, c in zip(top["word"], top["n"], class_of[1:])} | {END: (ends.n if ends else 0, 0)}
    discount = totals.once / (totals.once + 2 * totals.twice) if totals.once else 0.5
    return ClassModel(words, totals.tokens, totals.types, min(max(discount, 0.1), 0.9), head, {e: int(class_of[u]) for e, u in endings.items()},
                      int(class_of[other]), transitions, np.log10(np.maximum(joint.sum(0), 1)))


def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """``doc_id``, n_tokens, n_known, base_score and score of every row of ``docs``.

    score is the model's log10 probability of the whole text and its end; base_score is that
    of an add-one unigram model. A word's probability within its class is its count less a
    discount, divided by the class's tokens; an unseen word gets the discount alone. A null
    text is empty and has one token, its end. Repeated rows are scored each.
    """
    seen_base = math.log10(model.tokens + model.types + 1)
    words = {w: i for i, w in enumerate(model.head)}
    counts = np.array([n for n, _ in model.head.values()], np.float64)
    class_of = np.array([c for _, c in model.head.values()], np.int64)
    emission = np.log10(np.where(counts > 0, counts - model.discount, model.discount)) - model.class_tokens[class_of]
    base = np.log10(counts + 1)
    endings, other, transitions, class_tokens = model.endings, model.other, model.transitions, model.class_tokens
    shared = docs.sparkSession.sparkContext.broadcast((words, counts > 0, class_of, emission, base))

    def known_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per text with all that frequent words and classes give, and a row per rare word of it."""
        words, known, class_of, emission, base = shared.value
        texts, rare_row, rare_word, rare_n = [], [], [], []

        def finished() -> pa.RecordBatch:
            n, m = len(texts), len(rare_row)
            column = lambda values, kind, after: pa.concat_arrays([pa.array(values, kind), pa.nulls(after, kind)])
            rows, ids, tokens_, known_, base_, score_ = zip(*texts)
            made = pa.RecordBatch.from_arrays([
                pa.array([*rows, *rare_row], pa.int64()), column(ids, pa.int64(), m),
                column(tokens_, pa.int64(), m), column(known_, pa.int64(), m), column(base_, pa.float64(), m),
                column(score_, pa.float64(), m), pa.concat_arrays([pa.nulls(n, pa.binary()), pa.array(rare_word, pa.binary())]),
                pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(rare_n, pa.int64())])],
                ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "word", "times"])
            texts.clear(), rare_row.clear(), rare_word.clear(), rare_n.clear()
            return made

        for batch in batches:
            for row, doc_id, text in zip(*batch.columns):
                n_tokens = n_known = last = 0
                base_sum = total = 0.0
                times: Counter = Counter()
                for tokens in _tokens(text.as_py()):
                    at = np.fromiter(map(words.get, tokens, itertools.repeat(-1)), np.int64, len(tokens))
                    classes = class_of[at]
                    rare = np.flatnonzero(at < 0)
                    head = at[at >= 0]
                    if len(rare):
                        rare_words = [tokens[i] for i in rare.tolist()]
                        classes[rare] = [endings.get(w[-_ENDING:], other) for w in rare_words]
                        total -= class_tokens[classes[rare]].sum()
                        times.update(rare_words)
                    total += emission[head].sum() + transitions[np.concatenate([[last], classes[:-1]]), classes].sum()
                    n_tokens, n_known, last = n_tokens + len(tokens), n_known + int(known[head].sum()), classes[-1]
                    base_sum += base[head].sum()
                texts.append((row.as_py(), doc_id.as_py(), n_tokens, n_known, base_sum - n_tokens * seen_base, total))
                rare_row += [texts[-1][0]] * len(times)
                rare_word += times.keys()
                rare_n += times.values()
                if len(rare_row) + len(texts) > _WORDS_TOGETHER:
                    yield finished()
        if texts:
            yield finished()

    schema = "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, word binary, times long"
    parts = store(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), utf8("text").alias("text"))
                  .mapInArrow(known_part, schema), "text-scores")
    n = F.coalesce("n", F.lit(0))
    rare = parts.where("word is not null").select("row", "word", "times").join(model.words, "word", "left").groupBy("row").agg(
        F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("times") * F.log10(n + 1)).alias("rare_base"),
        F.sum(F.col("times") * F.log10(F.when(n > 0, n - model.discount).otherwise(model.discount))).alias("rare_score"))
    add = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return parts.where("word is null").drop("word", "times").join(rare, "row", "left").select(
        "doc_id", "n_tokens", add("n_known", "rare_known"), add("base_score", "rare_base"), add("score", "rare_score"))
