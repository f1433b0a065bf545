"""Corpus operators bound to the tables of a data folder.

Each function takes (spark, data_dir), applies one operator to its whole table and returns
the operator's decisions together with digests that make its outputs checkable.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import alignment, class_model, divergence, filled_sequences, language, licenses, mixing, packing, quality, records, set_join
from tallyspark.llm.exact_copies import find_exact_copies
from tallyspark.session import scratch_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 4096 tokens."""
    packed = packing.pack_documents(documents(spark, data_dir), end_id=1, capacity=4096)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def filled_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in sequences of 2048 tokens that need no padding."""
    return filled_sequences.fill_with_documents(documents(spark, data_dir), end_id=1, capacity=2048).drop("ids")


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document written to binary token files and read back."""
    folder = scratch_path(spark, "token-records")
    records.write_records(documents(spark, data_dir), folder, end_id=2)
    back = records.read_records(records.read_index(spark, folder), folder,
                                lambda ids: zlib.crc32(ids.astype("<u4")), "ids_crc32")
    return back.select("doc_id", F.col("start"), "n_tokens", "ids_crc32")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which row of each group of equal texts stays."""
    return find_exact_copies(documents(spark, data_dir)).drop("row_hash")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside one fold in four."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    dictionaries = language.learn_dictionaries(docs.where(~held_out))
    found = language.identify_language(docs, dictionaries)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "rejected")


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a class bigram model learned outside one fold in seven."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = class_model.train(docs.where(~held_out))
    return class_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, perplexity and the quality verdict of every document."""
    return quality.judge_documents(documents(spark, data_dir)).select(
        "doc_id", *quality.COUNTS, "base_failed", "kept", "log_perplexity", "low", "high")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    phrases = F.filter("spans", lambda s: s["exact"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(phrases, lambda s: s["first_word"].cast("long"))
    return licenses.find_notices(documents(spark, data_dir)).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"),
        labels(F.col("spans")).alias("labels"), F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"))


# Share of the corpus's tokens that each kind of document should have.
DOMAIN_TARGETS = {"good": 0.9, "poor": 0.1, "toxic": 0.0}


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each of them apart."""
    return divergence.audit_sources(documents(spark, data_dir), least=3, top=200)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common these links are in all."""
    return alignment.score_documents(alignment.align(documents(spark, data_dir)))


def labelled_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of labels as one domain per document."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor").alias("domain"))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document so that the domains' tokens match their targets."""
    rates = mixing.mix(documents(spark, data_dir), labelled_domains(spark, data_dir), DOMAIN_TARGETS)
    return rates.select("doc_id", "tokens", "posterior", "rate")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of documents that share 85 % of their four-word shingles."""
    return set_join.link_similar(documents(spark, data_dir), words=4, percent=85).drop("row_hash")
