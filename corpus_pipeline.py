"""From raw documents to packed training sequences.

Every stage takes (spark, docs, data_dir) with the documents its predecessor kept, and returns
a DataFrame. All but the last return documents with all their columns. ``run`` writes each
stage's result as Parquet below the folder that ``spark.checkpoint.dir`` names and reads it
back for the next stage, so a stage can be repeated without the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm import exact_copies, mixing, packing, quality, queries, set_join
from tallyspark.llm.common import store


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without short or repetitive texts and those with unusual perplexity for their language."""
    return quality.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_copies.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by 80 % common five-word shingles."""
    return set_join.keep_one_of_linked(docs, words=5, percent=80)


def drop_unwanted_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without documents whose fitted mixing rate rounds to no use at all: toxic ones."""
    rates = store(mixing.mix(docs, queries.labelled_domains(spark, data_dir), queries.DOMAIN_TARGETS), "rates")
    return mixing.use_whole_copies(docs, rates)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's token ids with their place in training sequences of 4096 tokens."""
    return packing.pack_documents(docs, end_id=1, capacity=4096)


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("mixing", drop_unwanted_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = queries.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
