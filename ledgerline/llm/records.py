"""Token files for training: length-delimited binary records with a separate offset index.

A data file holds the documents of one range of ids, in order. Each record is
framed as length (8 bytes), masked checksum of the length (4), token ids, and
masked checksum of the ids (4), all little-endian. Ids take two bytes where the
vocabulary allows it, else four. Checksums are CRC-32, masked by rotation and
an offset so that a checksum of data that holds checksums stays meaningful.

The index is a Parquet table with one row per document: file, offset, size. A
reader can fetch any document in any order without reading what lies before
it. Only the index tells which files count, so files of tasks that were lost
and run again do no harm.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_dir
from . import documents, tokens

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
HEAD, FOOT = 12, 4

INDEX = "doc_id long, part int, file string, width int, offset long, size long, tokens_before long, n_tokens long"


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def framed(payload: bytes) -> bytes:
    head = struct.pack("<Q", len(payload))
    return b"".join((head, struct.pack("<I", masked_checksum(head)), payload,
                     struct.pack("<I", masked_checksum(payload))))


def unframed(record: bytes) -> bytes:
    """The payload of a record; a damaged record is an error."""
    head, payload = record[:8], record[HEAD:-FOOT]
    if (struct.unpack("<Q", head)[0] != len(payload) or struct.unpack("<I", record[8:HEAD])[0] != masked_checksum(head)
            or struct.unpack("<I", record[-FOOT:])[0] != masked_checksum(payload)):
        raise ValueError("damaged record: its length or checksum does not fit")
    return payload


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder that all executors share (file, hdfs, s3, gs or abfs)."""
    uri = f"file://{folder[5:]}" if folder.startswith("file:/") and not folder.startswith("file://") else folder
    return fs.FileSystem.from_uri(uri)


def write(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the token ids of ``docs`` (doc_id, text), each with ``end_id`` behind it, in ascending doc_id.

    A null text counts as empty; rows without doc_id come first; rows that
    share a doc_id lie side by side. ``folder`` must be new.
    """
    sent = tokens.shared(docs.sparkSession, tokenizer)

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(sent.value)
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        end = np.array([end_id], dtype="<u4").tobytes()
        store, path = open_folder(folder)
        store.create_dir(f"{path}/data", recursive=True)
        part = TaskContext.get().partitionId()
        name = f"data/part-{part:06d}-{uuid.uuid4().hex[:12]}.rec"
        offset = before = 0
        with store.open_output_stream(f"{path}/{name}") as out:
            for batch in tokens.slices(batches):
                rows = []
                for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(tokens.texts(batch.column("text")))):
                    ids = np.frombuffer(ids + end, dtype="<u4")
                    record = framed(ids.astype(f"<u{width}").tobytes())
                    out.write(record)
                    rows.append((doc, part, name, width, offset, len(record), before, len(ids)))
                    offset, before = offset + len(record), before + len(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.string(), pa.int32(),
                                                                 *[pa.int64()] * 4))],
                    [x.split()[0] for x in INDEX.split(", ")])

    text = F.col("text").cast("string")
    ordered = (docs.select(F.col("doc_id").cast("long"), text.alias("text"))
               .repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id"))
    ordered.mapInArrow(write_part, INDEX).write.parquet(f"{folder}/index")


def index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document, with start: the tokens of all documents before it."""
    rows = spark.read.parquet(f"{folder}/index")
    # One row per data file, so this running sum over all of them is short.
    files = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return rows.join(starts, "part").withColumn("start", F.col("base") + F.col("tokens_before")).drop("base")


def read(rows: DataFrame, folder: str) -> DataFrame:
    """The documents of these index rows: doc_id, start and ids (unsigned 32-bit, little-endian)."""

    def read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        opened, name = None, None
        for batch in tokens.slices(batches):
            found = []
            for file, width, offset, size in zip(*(batch.column(c).to_pylist() for c in ("file", "width", "offset", "size"))):
                if file != name:
                    opened, name = store.open_input_file(f"{path}/{file}"), file
                payload = unframed(opened.read_at(size, offset))
                found.append(np.frombuffer(payload, dtype=f"<u{width}").astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), pa.array(found, pa.binary())],
                                             ["doc_id", "start", "ids"])

    return rows.select("doc_id", "start", "file", "width", "offset", "size").mapInArrow(
        read_rows, "doc_id long, start long, ids binary")


def document_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token records, read them back, and report each one's place and checksum."""
    folder = work_dir(spark, "token-records")
    write(documents.read(spark, tables_dir), folder, tokens.tokenizer_path(TOKENIZER))
    return read(index(spark, folder), folder).select(
        "doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
