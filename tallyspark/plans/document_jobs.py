"""Jobs over text and table rows extracted from PDF account statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import statements as ST
from tallyspark.session import scratch_path
from tallyspark.sources.file_corpus import catalogue, write_corpus
from tallyspark.sources.sinks import publish
from tallyspark.sources.tables import Tables


def assemble_statement_text(spark: SparkSession, data_dir: str, first_page: int | None = None,
                            last_page: int | None = None) -> DataFrame:
    return ST.assemble_text(Tables(spark, data_dir).statement_pages, first_page, last_page)


def promote_headers(spark: SparkSession, data_dir: str, first_page: int | None = None,
                    last_page: int | None = None) -> DataFrame:
    return ST.promote_headers(Tables(spark, data_dir).statement_rows, first_page, last_page)


def statement_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ST.statement_catalog(t.statement_pages, t.statement_rows)


def statement_ingest(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """One transactions table for all statement files, written as one dataset."""
    t = Tables(spark, data_dir)
    return publish(ST.statement_transactions(t.statement_rows, t.statement_pages), "statement_transactions",
                   output_path)


def file_catalog(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Store every statement's text as a file, and list the stored files with their sizes."""
    folder = folder or scratch_path(spark, "statement_files")
    write_corpus(Tables(spark, data_dir).statement_pages, folder)
    return catalogue(spark, folder)
