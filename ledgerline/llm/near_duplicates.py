"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits: each is the majority of that bit over the hashes of
all word shingles of a text. Texts that share most shingles differ in few bits.

Pairs within a few bits are found without comparing all fingerprints. Every
fingerprint is mapped to the number of ones in each of its 32 two-bit segments.
The Manhattan distance of two such count vectors is never above the number of
differing bits, so it is a lower bound. The 32 counts form eight groups of
four: vectors within distance d agree exactly on at least 8 - d groups. Each
choice of 8 - d groups is a grid whose cells hold the fingerprints that agree
there; pairs are looked for within cells, first by the lower bound, then by the
exact number of differing bits.

Only distinct fingerprints take part, so copies never pile up. A crowded cell
is searched outwards from one fingerprint at a time, and what has been reached
is not compared again: enough links come out to connect every group, not all
of its pairs. Groups are then connected components over those links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import settled
from . import documents

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
GROUPS = 8
EVEN_BITS = 0x5555555555555555
#: Cells up to this size are compared pair by pair, in one sweep over many cells.
SMALL_CELL = 16
HASHES_AT_ONCE = 1 << 16


def simhash(text: str, words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text as a signed 64-bit number.

    Letters A-Z are lower-cased; words are separated by ASCII white space. A
    text of fewer words than a shingle has counts as one shingle; a text
    without words gives 0.
    """
    parts = text.encode().lower().split()
    if not parts:
        return 0
    joined, size = b" ".join(parts), min(words, len(parts))
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    n = len(parts) - size + 1
    spans = list(zip(starts[:n].tolist(), ends[size - 1:].tolist()))
    for at in range(0, n, HASHES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans[at:at + HASHES_AT_ONCE]], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprint(text: str | Column, words: int = SHINGLE_WORDS) -> Column:
    """``simhash`` of a text column; null counts as a text without words."""

    @F.pandas_udf("long")
    def simhashes(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t or "", words) for t in texts], dtype="int64")

    return simhashes(text)


def segment_counts(bits):
    """Ones in each two-bit segment, written as 00, 01 or 11, so that differing bits are the Manhattan distance.

    Works on Spark columns and on numpy arrays of signed numbers.
    """
    shifted = F.shiftright(bits, 1) if isinstance(bits, Column) else bits >> 1
    both = bits.bitwiseAND(shifted).bitwiseAND(F.lit(EVEN_BITS)) if isinstance(bits, Column) else bits & shifted & EVEN_BITS
    if isinstance(bits, Column):
        return bits.bitwiseOR(shifted).bitwiseAND(F.lit(EVEN_BITS)).bitwiseOR(F.shiftleft(both, 1))
    return (bits | shifted) & EVEN_BITS | both << 1


def grid_masks(max_bits: int) -> list[int]:
    """For each choice of count groups that a close pair must agree on, the bits they take."""
    byte = [0xFF << 8 * i for i in range(GROUPS)]
    return [int(np.uint64(sum(c)).astype(np.int64)) for c in combinations(byte, GROUPS - max_bits)]


def _close(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Positions of pairs within ``max_bits``: by the Manhattan distance first, then exactly."""
    maybe = np.flatnonzero(np.bitwise_count((segment_counts(a) ^ segment_counts(b)).view(np.uint64)) <= max_bits)
    a = a[maybe] if len(a) > 1 else a
    return maybe[np.bitwise_count((a ^ b[maybe]).view(np.uint64)) <= max_bits]


def _links_in_cell(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected within one crowded cell."""
    rest = prints
    while len(rest) > 1:
        reached, rest = [rest[:1]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = _close(one, rest, max_bits)
            if len(near):
                found = rest[near]
                yield np.repeat(one, len(found)), found
                reached.extend(found[i:i + 1] for i in range(len(found)))
                rest = np.delete(rest, near)


def _links(cells: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within cells; ``cells`` numbers the rows' cells in order."""
    sizes = np.bincount(cells)
    small = sizes[cells] <= SMALL_CELL
    few_cells, few = cells[small], prints[small]
    for step in range(1, SMALL_CELL):
        pairs = np.flatnonzero(few_cells[step:] == few_cells[:-step])
        if not len(pairs):
            break
        a, b = few[pairs], few[pairs + step]
        near = _close(a, b, max_bits)
        yield a[near], b[near]
    ends = np.cumsum(sizes)
    for cell in np.flatnonzero(sizes > SMALL_CELL):
        yield from _links_in_cell(prints[ends[cell] - sizes[cell]:ends[cell]], max_bits)


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (A, B) that connect all fingerprints within ``max_bits``. ``prints`` has distinct values of PRINT."""
    counts = segment_counts(F.col("PRINT"))
    cells = prints.select("PRINT", F.posexplode(F.array(*[
        counts.bitwiseAND(F.lit(m)) for m in grid_masks(max_bits)])).alias("GRID", "CELL"))
    dealt = cells.repartition("GRID", "CELL").sortWithinPartitions("GRID", "CELL")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def found(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            if rows.shape[1] > 1:
                new = np.any(rows[:2, 1:] != rows[:2, :-1], axis=0)
                cell = np.concatenate(([0], np.cumsum(new)))
                pairs = list(_links(cell, rows[2], max_bits))
                if pairs:
                    both = np.unique(np.sort(np.array([np.concatenate(x) for x in zip(*pairs)]), axis=0), axis=1)
                    yield pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], ["A", "B"])

        for batch in batches:
            rows = np.array([batch.column(c).to_numpy() for c in ("GRID", "CELL", "PRINT")], dtype=np.int64)
            if not rows.shape[1]:
                continue
            # The last cell of a batch may go on in the next one.
            last = np.flatnonzero(np.any(rows[:2] != rows[:2, -1:], axis=0))
            cut = last[-1] + 1 if len(last) else 0
            if cut or held and np.any(held[-1][:2, -1] != rows[:2, 0]):
                yield from found(np.concatenate([*held, rows[:, :cut]], axis=1))
                held = []
            held.append(rows[:, cut:])
        if held:
            yield from found(np.concatenate(held, axis=1))

    return dealt.mapInArrow(find, "A long, B long")


def groups(marked: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprints (PRINT) that have links, with the GROUP they are connected to."""
    found = settled(links(marked.select("PRINT").distinct(), max_bits))
    nodes = found.select(F.explode(F.array("A", "B")).alias("NODE"))
    return connected_components(nodes, found).select(F.col("NODE").alias("PRINT"), F.col("COMPONENT").alias("GROUP"))


def with_components(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, PRINT and component_id (the smallest doc_id connected to it) of every row of ``docs`` (doc_id, text).

    Texts without words have fingerprint 0 and are linked like any other. A
    null doc_id is never a component's id unless the whole component has none.
    """
    marked = settled(docs.select("doc_id", fingerprint("text", words).alias("PRINT")))
    firsts = marked.groupBy("PRINT").agg(F.min("doc_id").alias("first"))
    grouped = firsts.join(groups(marked, max_bits), "PRINT", "left").select(
        "PRINT", "first", F.coalesce("GROUP", "PRINT").alias("GROUP"))
    smallest = grouped.groupBy("GROUP").agg(F.min("first").alias("component_id"))
    return marked.join(grouped.join(smallest, "GROUP").select("PRINT", "component_id"), "PRINT")


def without_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the smallest doc_id, then the smallest text digest.

    All columns stay. Rows that repeat both doc_id and text count as one. Rows
    without a doc_id come last in the choice. Texts without words form one group.
    """
    key = F.md5(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.coalesce("text", F.lit(""))))
    marked = settled(docs.select("doc_id", key.alias("key"), fingerprint("text", words).alias("PRINT")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key")).alias("first")
    kept = (marked.groupBy("PRINT").agg(first).join(groups(marked, max_bits), "PRINT", "left")
            .groupBy(F.coalesce("GROUP", "PRINT").alias("GROUP")).agg(F.min("first").alias("first"))
            .select(F.col("first.key").alias("key")))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return rows.join(kept, "key").dropDuplicates(["key"]).select("row.*")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = with_components(documents.read(spark, tables_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("PRINT"), 16, "0")).alias("fingerprint"), "component_id")
