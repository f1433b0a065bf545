"""A corpus of text files, one for each document, and its catalogue.

Stored names are hashes of the documents' names, since those may differ in nothing but case or
white space, or be too long for a file system. A table beside the files tells which is which.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_INDEX = "name string, stored string, page_count long"


def write_corpus(pages: DataFrame, folder: str) -> None:
    """Write one UTF-8 file per distinct ``file`` of ``pages`` (file, page, text) below ``folder``.

    A file holds the non-null texts of its pages in page order, joined by one newline. Tasks write
    the files themselves, to a folder that all executors reach; a task that runs again writes the
    same bytes to the same names. Files are spread over 256 subfolders, which keeps listing fast.
    """
    from pyarrow import fs
    texts = (pages.groupBy("file").agg(F.count("*").alias("page_count"),
                                       F.array_sort(F.collect_list(F.when(F.col("text").isNotNull(), F.struct("page", "text")))).alias("parts"))
             .select(F.col("file").alias("name"), F.sha2(F.col("file"), 256).alias("stored"), "page_count",
                     F.array_join(F.transform("parts", lambda p: p["text"]), "\n").cast("binary").alias("text")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, base = fs.FileSystem.from_uri(folder)
        made: set[str] = set()
        for batch in batches:
            for stored, text in zip(batch.column(1).to_pylist(), batch.column(3)):
                if stored[:2] not in made:
                    target.create_dir(f"{base}/files/{stored[:2]}", recursive=True)
                    made.add(stored[:2])
                with target.open_output_stream(f"{base}/files/{stored[:2]}/{stored}") as out:
                    out.write(text.as_py())
            yield batch.select(["name", "stored", "page_count"])

    texts.mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")


def catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """file, size_bytes and page_count of every stored file.

    Sizes are those that the file system lists, one subfolder a task at a time; no file is opened.
    (Spark's own file sources leave out empty files.)
    """
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs
        source, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for part in batch.column(0).to_pylist():
                found = source.get_file_info(fs.FileSelector(f"{base}/files/{part:02x}", allow_not_found=True))
                yield pa.RecordBatch.from_arrays([pa.array([f.base_name for f in found], pa.string()), pa.array([f.size for f in found], pa.int64())],
                                                 ["stored", "size_bytes"])

    stored = spark.range(256).mapInArrow(sizes, "stored string, size_bytes long")
    names = spark.read.schema(_INDEX).parquet(f"{folder}/index")
    return stored.join(names, "stored").select(F.col("name").alias("file"), "size_bytes", "page_count")
