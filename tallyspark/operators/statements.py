"""Tables of text and rows extracted from PDF account statements.

Pages are (file, page, text); extracted table rows are (file, page, table_no, row_no,
cells) with row 0 as the header. Per-table and per-file work is grouped aggregation over
table keys; body rows are joined to their table's header, never collected per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.cleaning import strip_ws

TABLE = ["file", "page", "table_no"]


def _page_range(df: DataFrame, first_page: int | None, last_page: int | None) -> DataFrame:
    if first_page is not None:
        df = df.where(F.col("page") >= first_page)
    if last_page is not None:
        df = df.where(F.col("page") <= last_page)
    return df


def _blank(text: Column) -> Column:
    return text.isNull() | (strip_ws(text) == "")


def assemble_text(pages: DataFrame, first_page: int | None = None, last_page: int | None = None) -> DataFrame:
    """One text per file: kept pages in page order under '--- Page N ---', joined by a blank line."""
    kept = _page_range(pages, first_page, last_page).where(~_blank(F.col("text")))
    g = kept.groupBy("file").agg(F.sort_array(F.collect_list(F.struct("page", "text"))).alias("_p"),
                                 F.count(F.lit(1)).alias("n_pages"))
    block = F.transform("_p", lambda p: F.concat(F.lit("--- Page "), p["page"].cast("string"),
                                                  F.lit(" ---\n"), p["text"]))
    return g.select("file", F.array_join(block, "\n\n").alias("text"), "n_pages")


def _header_names(cells: Column, prefix: str, newline_to_space: bool) -> Column:
    def name(c: Column, i: Column) -> Column:
        cleaned = strip_ws(c)
        if newline_to_space:
            cleaned = F.regexp_replace(cleaned, r"\r?\n", " ")
        return F.when(c.isNull() | (c == ""), F.concat(F.lit(prefix), i.cast("string"))).otherwise(cleaned)
    return F.transform(cells, name)


def _tables_with_body(rows: DataFrame) -> DataFrame:
    """Per table: header cells and number of body rows, for tables that have body rows."""
    return (rows.groupBy(*TABLE)
            .agg(F.max(F.when(F.col("row_no") == 0, F.col("cells"))).alias("_header"),
                 F.count_if(F.col("row_no") > 0).alias("body_rows"))
            .where(F.col("body_rows") > 0))


def promote_headers(rows: DataFrame, first_page: int | None = None, last_page: int | None = None) -> DataFrame:
    """Body rows of every table with data, its first row promoted to cleaned column names."""
    r = _page_range(rows, first_page, last_page)
    tables = _tables_with_body(r)
    seq = F.dense_rank().over(Window.partitionBy("file").orderBy("page", "table_no")).cast("int")
    tables = tables.select(*TABLE, seq.alias("table_seq"),
                           _header_names(F.col("_header"), "Column_", False).alias("header"))
    body = r.where(F.col("row_no") > 0)
    return body.join(tables, TABLE).select("file", "page", "table_seq", "row_no", "header", "cells")


def statement_transactions(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Per file, the table with most body rows (first by page, table_no on ties), its body
    rows with the cleaned header, and the file's page count."""
    tables = _tables_with_body(rows)
    best = (tables.groupBy("file")
            .agg(F.min_by(F.struct("page", "table_no", "_header"),
                          F.struct(-F.col("body_rows"), F.col("page"), F.col("table_no"))).alias("_t"))
            .select("file", F.col("_t.page").alias("page"), F.col("_t.table_no").alias("table_no"),
                    _header_names(F.col("_t._header"), "Col_", True).alias("header")))
    n_pages = pages.groupBy("file").agg(F.count(F.lit(1)).alias("n_pages"))
    body = rows.where(F.col("row_no") > 0)
    out = body.join(best, TABLE).join(n_pages, "file", "left")
    return out.select("file", "page", "table_no", "row_no", "header", "cells",
                      F.coalesce("n_pages", F.lit(0)).cast("long").alias("n_pages"))


def statement_catalog(pages: DataFrame, rows: DataFrame) -> DataFrame:
    """Per file: pages, tables, body rows and empty pages."""
    p = pages.groupBy("file").agg(F.count(F.lit(1)).alias("n_pages"),
                                  F.count_if(_blank(F.col("text"))).alias("empty_pages"))
    t = rows.groupBy("file").agg(F.count_distinct("page", "table_no").alias("n_tables"),
                                 F.count_if(F.col("row_no") > 0).alias("n_body_rows"))
    j = p.join(t, "file", "full")
    zero = F.lit(0).cast("long")
    return j.select("file", F.coalesce("n_pages", zero).alias("n_pages"), F.coalesce("n_tables", zero).alias("n_tables"),
                    F.coalesce("n_body_rows", zero).alias("n_body_rows"),
                    F.coalesce("empty_pages", zero).alias("empty_pages"))


def file_catalog(files: DataFrame, pages: DataFrame) -> DataFrame:
    """Name, byte size and page count of every file of a corpus.

    ``files`` is a ``binaryFile`` listing (path, length); page counts come from the
    extracted-pages table, so no file content is read.
    """
    names = files.select(F.element_at(F.split("path", "/"), -1).alias("file"), F.col("length").alias("bytes"))
    counts = pages.groupBy("file").agg(F.count(F.lit(1)).alias("n_pages"))
    return names.join(counts, "file", "left").withColumn("n_pages", F.coalesce("n_pages", F.lit(0)))
