"""Weights for documents so that the token totals of domains match given targets.

Documents belong to domains softly. A naive Bayes classifier, learned from a labelled table,
gives each document a probability for every domain from the telling words it holds. Then
non-negative rates (how often a document is used) are fitted by projected gradient steps, so
that the expected tokens of each domain are as close to the targets as they can be.
Everything runs as DataFrame expressions; a step costs one small aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import keep_rows, row_hash, store

LABELLED_DOCUMENTS = 20_000  # bound of the classifier's sample
TELLING_WORDS = 100
LEAST_LIFT = 3.0  # how much more often texts of a domain hold a telling word than all texts
_NEAR = 0.02  # of a domain's own tokens at the start: its total is then near its target
_SLOW = 0.05  # of the same: what a step must change for a small domain to go on


def _words(text: str) -> Column:
    """Lower-case words and runs of punctuation, parted where they meet and at white space."""
    return F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x00-\x20]+|(?<=[0-9a-z\x80-\uFFFF])(?=[\x21-\x2F\x3A-\x60\x7B-\x7F])")


def learn_domains(docs: DataFrame, labels: DataFrame, max_documents: int = LABELLED_DOCUMENTS,
                  telling_words: int = TELLING_WORDS) -> tuple[DataFrame, dict[str, float]]:
    """Weights of telling words, and the score of a text without any, per domain.

    ``labels`` has doc_id and domain; rows with a null are ignored. The classifier is fitted on
    at most about ``max_documents`` labelled documents, picked by a hash of their ids. Words are
    ranked by how much more often the texts of any one domain hold them than other texts.
    """
    known = labels.where("doc_id is not null and domain is not null").select("doc_id", "domain")
    share = min(1.0, max_documents / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = store(docs.select("doc_id", "text").join(F.broadcast(picked) if max_documents <= 100_000 else picked, "doc_id")
                  .select("domain", F.array_distinct(_words("text")).alias("words")), "labelled-words")
    sizes = {r.domain: r["count"] for r in texts.groupBy("domain").count().orderBy("domain").collect()}
    if not sizes:
        return docs.sparkSession.createDataFrame([], "word string"), {}
    total = sum(sizes.values())
    counts = texts.select("domain", F.explode("words").alias("word")).where("word <> ''").groupBy("word").agg(
        *(F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(sizes)))
    rate = lambda i, n: (F.col(f"n{i}") + 0.5) / (n + 1.0)
    any_rate = (sum(F.col(f"n{i}") for i in range(len(sizes))) + 0.5) / (total + 1.0)
    tells = F.greatest(F.lit(0.0), *(F.when(rate(i, n) >= LEAST_LIFT * any_rate, rate(i, n) * F.log(rate(i, n) / any_rate)).otherwise(0.0) for i, n in enumerate(sizes.values())))
    top = counts.where(tells > 0).orderBy(tells.desc(), "word").limit(telling_words)
    weights = store(top.select("word", *(F.log(rate(i, n) / (1 - rate(i, n))).alias(f"w{i}") for i, n in enumerate(sizes.values())),
                               *(F.log(1 - rate(i, n)).alias(f"absent{i}") for i, n in enumerate(sizes.values()))), "telling-words")
    absent = weights.agg(*(F.coalesce(F.sum(f"absent{i}"), F.lit(0.0)).alias(f"a{i}") for i in range(len(sizes)))).first()
    return (weights.select("word", *(f"w{i}" for i in range(len(sizes)))),
            {d: float(np.log(n / total) + absent[i]) for i, (d, n) in enumerate(sizes.items())})


def domain_posteriors(docs: DataFrame, weights: DataFrame, scores: Mapping[str, float]) -> DataFrame:
    """doc_id, row_hash, tokens (words and runs of punctuation) and ``posterior`` (one probability per domain,
    in the order of ``scores``) for every row of ``docs``. A null text has no tokens and gets the
    probabilities of a text without telling words."""
    words = [r.word for r in weights.collect()]
    lexicon = F.array(*map(F.lit, words)) if words else F.array().cast("array<string>")
    found = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", row_hash(docs).alias("row_hash"), _words("text").alias("words"))
    found = found.select("row", "doc_id", "row_hash", F.size(F.array_remove("words", "")).cast("long").alias("tokens"),
                         F.explode_outer(F.array_intersect("words", lexicon)).alias("word"))
    n = range(len(scores))
    summed = found.join(F.broadcast(weights), "word", "left").groupBy("row", "doc_id", "row_hash", "tokens").agg(
        *(F.coalesce(F.sum(f"w{i}"), F.lit(0.0)).alias(f"s{i}") for i in n))
    logs = [F.col(f"s{i}") + s for i, s in enumerate(scores.values())]
    most = F.greatest(*logs) if len(logs) > 1 else logs[0]
    parts = [F.exp(x - most) for x in logs]
    whole = sum(parts[1:], parts[0])
    return summed.select("doc_id", "row_hash", "tokens", F.array(*(p / whole for p in parts)).alias("posterior"))


def fit_rates(posteriors: DataFrame, targets: Mapping[str, float], steps: int = 20, tolerance: float = 2e-3) -> DataFrame:
    """Adds ``rate``, at least 0, to documents with ``tokens`` and ``posterior``.

    ``targets`` gives the wanted share of all present tokens per domain, in the order of the
    posteriors; they may add up to less or more than 1. All rates start at 1. Each step moves
    them against the gradient of the squared differences and sets negative ones to 0. A domain's
    part of the gradient is divided by its overlap with all domains, which keeps steps from
    overshooting, and left out once the domain is near its target: documents with a small
    probability of an unwanted domain are then not punished for it. Near means within
    ``tolerance`` of all tokens and within 2 % of the domain's own tokens, so a rare domain
    meets its target too. Of a rare domain much may be left that is spread thinly over documents
    of others; below ``tolerance`` of all tokens it is left out as well once steps hardly change it.
    It ends when no domain is left to correct, or the best that non-negative rates allow is reached.
    """
    n = len(targets)
    p = [F.col("posterior")[i] for i in range(n)]
    rate, start, before = F.lit(1.0), None, None
    for _ in range(steps):
        used = rate * F.col("tokens")
        active = F.when(rate > 0, F.col("tokens")).otherwise(0)
        sums = posteriors.agg(F.sum("tokens"), *(F.sum(used * p[i]) for i in range(n)),
                              *(F.sum(active * p[i] * p[j]) for i in range(n) for j in range(n))).first()
        total = float(sums[0] or 0)
        if not total:
            break
        wanted = np.array(list(targets.values())) * total
        reached = np.array(sums[1:n + 1], float)
        start = reached if start is None else start
        missed = reached - wanted
        off = np.abs(missed) > np.minimum(tolerance * total, _NEAR * start)
        if before is not None:
            changed = np.abs(missed - before)
            off &= (np.abs(missed) > tolerance * total) | (changed > _SLOW * start)
            if (changed <= 1e-6 * start).all():
                break
        if not off.any():
            break
        before = missed
        overlap = np.array(sums[n + 1:], float).reshape(n, n).sum(axis=1)
        step = np.where(off, missed / np.maximum(overlap, 1e-9), 0.0)
        rate = F.greatest(F.lit(0.0), rate - sum((p[i] * float(step[i]) for i in range(1, n)), p[0] * float(step[0])))
    return posteriors.withColumn("rate", rate)


def mix(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float]) -> DataFrame:
    """doc_id, row_hash, tokens, posterior and rate for every row of ``docs`` (doc_id, text).

    ``targets`` maps each domain of ``labels`` to its wanted share of tokens; domains that are
    not labelled are left out, labelled ones without a target get 0. Without any labelled document
    there are no domains: posteriors are empty and every document is used once.
    """
    weights, scores = learn_domains(docs, labels)
    if not scores:
        tokens = F.size(F.array_remove(_words("text"), "")).cast("long")
        return docs.select("doc_id", row_hash(docs).alias("row_hash"), tokens.alias("tokens"), F.array().cast("array<double>").alias("posterior"),
                           F.lit(1.0).alias("rate"))
    posteriors = store(domain_posteriors(docs, weights, scores), "posteriors")
    return fit_rates(posteriors, {d: targets.get(d, 0.0) for d in scores})


def use_whole_copies(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """``docs`` without the rows whose rate rounds to no copy at all. All columns stay."""
    return keep_rows(docs, rates.withColumn("kept", F.col("rate") >= 0.5))
