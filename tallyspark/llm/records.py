"""Token ids in binary record files, with a separate index for reads in any order.

A record is one document's token ids, framed so that a reader can check what it got:

    length of the payload        8 bytes, little-endian
    masked CRC-32 of the length  4 bytes
    payload                      bytes per id (1 byte: 2 or 4), then the ids, little-endian
    masked CRC-32 of the payload 4 bytes

Checksums are masked (rotated, plus a constant) so that data which holds checksums of its
own stays checkable. The index is a Parquet table with the file, offset and size of every
record; shuffle or filter it like any other table and read only those records.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import utf8
from tallyspark.llm.encoding import default_tokenizer_path, worker_encoder

INDEX_SCHEMA = "doc_id long, file_no int, file string, record_start long, record_bytes long, tokens_before long, n_tokens long"
_FRAME = 16  # bytes of a record besides its payload


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(ids: np.ndarray) -> bytes:
    """One record holding ``ids``."""
    width = 4 if len(ids) and ids.max() > 0xFFFF else 2
    payload = bytes([width]) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def unframe(record: bytes) -> np.ndarray:
    """The ids (uint32) of a record; raises ValueError if it was damaged."""
    payload = record[12:-4]
    if (len(record) <= _FRAME or masked_crc(record[:8]) != struct.unpack("<I", record[8:12])[0]
            or struct.unpack("<Q", record[:8])[0] != len(payload)
            or masked_crc(payload) != struct.unpack("<I", record[-4:])[0]):
        raise ValueError("damaged record")
    return np.frombuffer(payload, f"<u{payload[0]}", offset=1).astype(np.uint32)


def write_records(docs: DataFrame, folder: str, end_id: int, tokenizer_path: str | None = None) -> None:
    """Write the token ids of ``docs`` (doc_id, text), each followed by ``end_id``.

    Files hold ascending ranges of doc_id (nulls first, equal ids ordered by text) and are
    written by the tasks themselves to ``folder``, which all executors must reach. A file's
    name is new for each attempt of a task and only finished tasks enter the index, so lost
    or repeated tasks do no harm. A null text is empty: its record holds ``end_id`` alone.
    """
    from pyarrow import fs
    path = tokenizer_path or default_tokenizer_path()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, place, tokens = worker_encoder(path), None, 0, 0
        number = TaskContext.get().partitionId()
        name = f"ids-{number:06d}-{uuid.uuid4().hex}.rec"
        target, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            if out is None:
                target.create_dir(base, recursive=True)
                out = target.open_output_stream(f"{base}/{name}")
            rows = []
            for text in batch.column(1).to_pylist():
                ids = encoder.encode_text(text)
                record = frame(np.append(ids, np.uint32(end_id)))
                out.write(record)
                rows.append((place, len(record), tokens, len(ids) + 1))
                place, tokens = place + len(record), tokens + len(ids) + 1
            starts, sizes, before, counts = (pa.array(c, pa.int64()) for c in zip(*rows)) if rows else [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([number] * len(rows), pa.int32()), pa.array([name] * len(rows), pa.string()),
                 starts, sizes, before, counts],
                ["doc_id", "file_no", "file", "record_start", "record_bytes", "tokens_before", "n_tokens"])
        if out is not None:
            out.close()

    rows = docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index"))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record; ``start`` counts the ids of all records before it."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    # One row per file, so the window runs over a small table.
    files = index.groupBy("file_no").agg(F.sum("n_tokens").alias("tokens"))
    starts = files.select("file_no", (F.sum("tokens").over(Window.orderBy("file_no")) - F.col("tokens")).alias("file_start"))
    return index.join(starts, "file_no").withColumn("start", F.col("file_start") + F.col("tokens_before")).drop("file_start")


def read_records(index: DataFrame, folder: str, summary: Callable[[np.ndarray], int], name: str) -> DataFrame:
    """Read the records that ``index`` lists, check them, and add column ``name`` (long) with
    ``summary`` of each record's ids."""
    from pyarrow import fs
    names = index.columns
    at = {c: names.index(c) for c in ("file", "record_start", "record_bytes")}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, base = fs.FileSystem.from_uri(folder)
        file, opened = None, None
        for batch in batches:
            values = []
            for f, start, size in zip(*(batch.column(at[c]).to_pylist() for c in at)):
                if f != file:
                    file, opened = f, source.open_input_file(f"{base}/{f}")
                values.append(summary(unframe(opened.read_at(size, start))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.int64())], [*names, name])

    schema = ", ".join(f"`{c}` {t}" for c, t in index.dtypes)
    return index.mapInArrow(read, f"{schema}, `{name}` long")
