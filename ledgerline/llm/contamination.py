"""Benchmark passages in training documents.

A document is contaminated where it holds a whole window of an item: ten
consecutive words, or all words of a shorter item. The search is a
prefix-filtered join for exact containment. The shingles of a window are
ordered by how rare they are in the documents; containment needs all of them,
so the rarest alone is a sufficient prefix to join on. What joins must lie so
that the whole window fits into the document, and is then compared word by
word.

The benchmark is the query set: it is read in blocks of bounded size, each sent
to all tasks, and documents are never shuffled. Each block takes one pass to
count its shingles and one to search. A benchmark of several blocks works on
documents kept in the checkpoint folder in between.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import settled
from . import documents, tokens

WINDOW = 10
SHINGLE = 5
#: Benchmark words that are sent to all tasks at a time (some 100 bytes each).
BLOCK_WORDS = 500_000

#: A-Z to lower case; every other ASCII character that is no letter or digit separates words.
_WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
_END = b"\0"

FOUND = "n_words long, hits array<long>, items array<string>"


def words(text: str) -> list[bytes]:
    return text.encode().translate(_WORD_BYTES).split()


def _codes(ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where ``size`` known words follow each other, and a hash of those words."""
    known = np.concatenate(([0], np.cumsum(ids > 0)))
    places = np.flatnonzero(known[size:] - known[:-size] == size) if len(ids) >= size else np.zeros(0, np.int64)
    codes = np.zeros(len(places), dtype=np.uint64)
    for i in range(size):
        codes = codes * np.uint64(0x9E3779B97F4A7C15) + ids[places + i].astype(np.uint64)
        codes ^= codes >> np.uint64(29)
    return places, codes


@dataclass
class Block:
    """Part of a benchmark: numbered words, and the distinct windows with the items that have them."""

    numbers: dict[bytes, int]
    windows: dict[bytes, set[str]]
    #: For each shingle size, its codes in order, and for each code the windows (offset in it, words) to try.
    keys: dict[int, tuple[np.ndarray, list[list[tuple[int, bytes]]]]]

    @classmethod
    def of(cls, items: list[tuple[str, list[bytes]]]) -> Block:
        numbers, windows = {_END: -1}, defaultdict(set)
        for item, ws in items:
            ids = np.array([numbers.setdefault(w, len(numbers)) for w in ws], dtype=np.int32)
            for at in range(max(1, len(ids) - WINDOW + 1)):
                windows[ids[at:at + WINDOW].tobytes()].add(item)
        return cls(numbers, dict(windows), {})

    def sizes(self) -> set[int]:
        return {min(SHINGLE, len(w) // 4) for w in self.windows}

    def shingles(self, window: bytes) -> tuple[int, np.ndarray]:
        ids = np.frombuffer(window, dtype=np.int32)
        size = min(SHINGLE, len(ids))
        return size, _codes(ids, size)[1]

    def order(self, counts: dict[int, int]) -> None:
        """Key every window by its rarest shingle."""
        tries: dict[int, dict[int, list]] = defaultdict(lambda: defaultdict(list))
        for window in self.windows:
            size, codes = self.shingles(window)
            at = min(range(len(codes)), key=lambda i: (counts.get(int(codes[i]), 0), int(codes[i])))
            tries[size][int(codes[at])].append((at, window))
        for size, found in tries.items():
            codes = sorted(found)
            self.keys[size] = np.array(codes, dtype=np.uint64), [found[c] for c in codes]

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of many texts in a row (0: not in the benchmark), and where each text ends."""
        ws = b" \0 ".join([t.encode().translate(_WORD_BYTES) for t in texts] + [b""]).split()
        ids = np.fromiter((self.numbers.get(w, 0) for w in ws), dtype=np.int32, count=len(ws))
        return ids, np.flatnonzero(ids == -1)

    def search(self, texts: list[str]) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
        """For each text its number of words, the merged ranges of hit words, and the items found."""
        ids, ends = self.ids(texts)
        hit, items = np.zeros(len(ids) + 1, dtype=bool), defaultdict(set)
        for size, (keys, tries) in self.keys.items():
            places, codes = _codes(ids, size)
            at = np.minimum(np.searchsorted(keys, codes), len(keys) - 1)
            for i in np.flatnonzero(keys[at] == codes).tolist():
                for offset, window in tries[at[i]]:
                    start = int(places[i]) - offset
                    end = start + len(window) // 4
                    if start >= 0 and end <= len(ids) and ids[start:end].tobytes() == window:
                        hit[start:end] = True
                        items[int(np.searchsorted(ends, start))] |= self.windows[window]
        edges = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0))
        first = 0
        for i, end in enumerate(ends.tolist()):
            a, b = np.searchsorted(edges, (first, end + 1))
            yield end - first, (edges[a:b] - first).tolist(), items.get(i, set())
            first = end + 1


def blocks(benchmark: DataFrame) -> Iterator[Block]:
    """The benchmark (item_id, text) in parts of about BLOCK_WORDS words; items without words are left out."""
    held, size = [], 0
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    for row in rows.where(F.col("text").isNotNull()).toLocalIterator():
        if ws := words(row["text"]):
            held.append((row["item"], ws))
            size += len(ws)
        if size >= BLOCK_WORDS:
            yield Block.of(held)
            held, size = [], 0
    if held:
        yield Block.of(held)


def shingle_counts(docs: DataFrame, block: Block) -> dict[int, int]:
    """How often the documents (text) hold each shingle of the block."""
    sizes = {s: np.unique(np.concatenate([c for w in block.windows for n, c in [block.shingles(w)] if n == s]))
             for s in block.sizes()}
    sent = docs.sparkSession.sparkContext.broadcast((block, sizes))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, sizes = sent.value
        totals = {s: np.zeros(len(codes), dtype=np.int64) for s, codes in sizes.items()}
        for batch in tokens.slices(batches):
            ids, _ = block.ids(tokens.texts(batch.column("text")))
            for size, keys in sizes.items():
                codes = _codes(ids, size)[1]
                at = np.minimum(np.searchsorted(keys, codes), len(keys) - 1)
                totals[size] += np.bincount(at[keys[at] == codes], minlength=len(keys))
        for size, n in totals.items():
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(sizes[size][seen].view(np.int64)), pa.array(n[seen])], ["code", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "code long, n long")
    return {r["code"] % (1 << 64): r["n"] for r in counted.groupBy("code").agg(F.sum("n").alias("n")).collect()}


def _searched(rows: DataFrame, block: Block) -> DataFrame:
    sent = rows.sparkSession.sparkContext.broadcast(block)

    @F.pandas_udf(FOUND)
    def search(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
        found = []
        for at in range(0, len(texts), tokens.SLICE):
            found += sent.value.search([t or "" for t in texts[at:at + tokens.SLICE]])
        n, hits, items = zip(*found) if found else ((), (), ())
        return pd.DataFrame({
            "n_words": pd.Series(n, dtype="int64"),
            "hits": [_merged(a, b) for a, b in zip(earlier["hits"], hits)],
            "items": [sorted({*(a if a is not None else ()), *b}) for a, b in zip(earlier["items"], items)]})

    return rows.withColumn("found", search(F.col("text"), F.col("found")))


def _merged(a: np.ndarray | None, b: list[int]) -> list[int]:
    """Union of two lists of ranges, each given as start, end, start, end and so on."""
    if a is None or not len(a):
        return b
    out: list[int] = []
    for start, end in sorted([*zip(a[::2], a[1::2]), *zip(b[::2], b[1::2])]):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return [int(x) for x in out]


def search(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each row of ``docs`` (column row) with what was found in its text.

    found has n_words, hits (start and end of each range of hit words, from 0)
    and items (distinct ids as strings, sorted; "" stands for a missing id). A
    null text has no words. An empty benchmark finds nothing.
    """
    text = F.col("row.text").cast("string")
    rows = docs.select(F.struct("*").alias("row")).select("row", text.alias("text"), F.lit(None).cast(
        f"struct<{FOUND.replace(' ', ':').replace(',:', ',')}>").alias("found"))
    searched = False
    for block in blocks(benchmark):
        block.order(shingle_counts(docs, block))
        rows = _searched(settled(rows) if searched else rows, block)
        searched = True
    return (rows if searched else _searched(rows, Block.of([]))).select("row", "found")


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold any window of a benchmark item."""
    return search(docs, benchmark).where(F.size("found.hits") == 0).select("row.*")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and benchmark items hit in every document."""
    found = search(documents.read(spark, tables_dir).select("doc_id", "text"), documents.read(spark, tables_dir, "benchmark"))
    # Subtracting the sum so far from each start and then from each end leaves the total length.
    n_hit = F.aggregate("found.hits", F.lit(0).cast("long"), lambda total, x: x - total)
    return found.select(
        "row.doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (F.size("found.hits") > 0).alias("contaminated"))
