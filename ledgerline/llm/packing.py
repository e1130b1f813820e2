"""Packing of token sequences into training windows of fixed length.

Documents become pieces of at most one window. Each task packs the pieces of
its own partition by best fit, largest first: a piece goes where it leaves the
least room. Windows that are nearly full are final. The others travel on as
items themselves: partitions are merged by eights, their underfull windows are
packed into each other, and so on until one partition is left or the rest is
too large to merge further. After a best fit no two windows of a task are half
empty, so what travels on is a small part of the pieces.

Pieces stay whole and no row is shuffled: partitions are only read together.
Every round is kept in the checkpoint folder. A task holds the rows of its
partition in memory, so give the packing narrow rows (ids can be joined back
by document and piece).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import settled
from . import documents, tokens

TOKENS = 2048
TOKENIZER = "word_bpe_49k.json"
END_ID = 0
#: A window is final from this share of its room on.
FULL = 0.98
#: Partitions read together in each round, and rows that one task may hold.
FAN_IN = 8
TASK_ROWS = 1_000_000

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = TOKENS,
                 memory: int | None = None) -> DataFrame:
    """Token ids of each document with ``end_id`` behind them, cut into pieces of at most ``capacity``.

    ``docs`` has doc_id and text. ids are little-endian unsigned 32-bit
    numbers. A document without text gives one piece of the end id alone. Each worker
    remembers up to ``memory`` bytes of words: more is faster.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    sent = tokens.shared(docs.sparkSession, tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.encoder(sent.value, memory).encode
        for batch in tokens.slices(batches):
            rows = [(doc, at // capacity, at, ids[4 * at:4 * (at + capacity)])
                    for doc, ids in zip(batch.column("doc_id").to_pylist(), encode(tokens.texts(batch.column("text"))))
                    for ids in [ids + end] for at in range(0, len(ids) // 4, capacity)]
            doc, piece, start, ids = zip(*rows)
            yield pa.RecordBatch.from_arrays([
                pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: largest first, each where it leaves the least room.

    Open bins are kept by their free room; the bits of ``rooms`` tell which
    amounts of room occur. An item over the capacity gets a bin of its own.
    """
    bins, offsets = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = made = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            bin_ = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, bin_, made = max(capacity, size), made, made + 1
        bins[i], offsets[i] = bin_, capacity - room if room <= capacity else 0
        left = room - size
        if 0 < left <= capacity:
            by_room[left].append(bin_)
            rooms |= 1 << left
    return bins, offsets


def _packed(size: str, capacity: int, round_no: int):
    """Packs the rows of a partition; in later rounds, rows of one sequence stay together as one item."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held) if (held := list(batches)) else None
        if not table or not table.num_rows:
            return
        lengths = np.maximum(np.nan_to_num(table[size].to_numpy().astype(float)), 0).astype(np.int64)
        old, item = np.unique(table["sequence_id"].to_numpy(), return_inverse=True) if round_no else (
            lengths, np.arange(len(lengths)))
        fills = np.bincount(item, lengths, len(old)).astype(np.int64)
        bins, offsets = best_fit(fills, capacity)
        total = np.bincount(bins, fills).astype(np.int64)
        first = (round_no << 56) + (TaskContext.get().partitionId() << 32)
        within = table["offset"].to_numpy() if round_no else 0
        table = table.drop_columns(["sequence_id", "offset", "filled"]) if round_no else table
        for name, value in (("sequence_id", first + bins[item]), ("offset", offsets[item] + within),
                            ("filled", total[bins[item]])):
            table = table.append_column(name, pa.array(value, pa.int64()))
        yield from table.to_batches(max_chunksize=10_000)

    return pack_partition


def pack(pieces: DataFrame, size: str = "length", capacity: int = TOKENS) -> DataFrame:
    """``pieces`` with sequence_id and offset: pieces of one sequence lie side by side from 0 on.

    Every row stays. Sequences hold at most ``capacity``; only an item larger
    than that gets a longer sequence, alone. A null size takes no room. Input
    columns named sequence_id, offset or filled are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset", "filled")
    schema = pieces.select("*", *[F.lit(0).cast("long").alias(c) for c in ("sequence_id", "offset", "filled")]).schema
    placed = settled(pieces.mapInArrow(_packed(size, capacity, 0), schema))
    underfull = F.col("filled") < FULL * capacity
    final, partitions, round_no = [], None, 0
    while True:
        held = placed.agg(F.max(F.shiftright("sequence_id", 32)).alias("last"), F.count_if(underfull).alias("rows")).first()
        partitions = partitions or (held["last"] or 0) + 1
        merged = max(math.ceil(partitions / FAN_IN), math.ceil(held["rows"] / TASK_ROWS))
        if not held["rows"] or merged >= partitions:
            break
        final.append(placed.where(~underfull))
        round_no += 1
        placed = settled(placed.where(underfull).coalesce(merged).mapInArrow(
            _packed(size, capacity, round_no), schema))
        partitions = merged
    for part in final:
        placed = placed.unionByName(part)
    return placed.drop("filled")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = TOKENS,
                   memory: int | None = None) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer, end_id, capacity, memory)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity=capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(documents.read(spark, tables_dir), tokens.tokenizer_path(TOKENIZER))
