"""How two tokenizers cut the same texts, and which of their tokens belong together.

Tokenizer A is a byte-level one of the ``tokenizers`` library, tokenizer B a
``sentencepiece`` model. Both are run on a space and the text, and both give
tokens that are runs of bytes. Where a token of A and one of B end at the same
byte, a group ends; within a group every two tokens that share bytes are linked.
How often two ids are linked in the whole corpus tells which token of A a token
of B usually stands for.

Copies of a text are aligned once: documents are grouped by their full text,
and a text's links count as often as it occurs. What a text has is then joined
to its documents. Both tokenizers begin a new token at single white space, so
words are aligned one by one, and frequent words are remembered.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.spreading import HEAVY_SHARE, spread_join
from ..session import settled, work_dir
from . import documents, tokens

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
#: Bytes of aligned words that one Python worker may remember, and about what one needs besides its content.
MEMORY = 96 << 20
PARTS_MEMORY = 32 << 20
ENTRY = 400
#: Texts aligned at a time: the more, the fewer words come up again.
SLICE = 512
#: Pairs of ids whose counts are sent to every worker (16 bytes each): the most frequent ones. Others are joined.
FREQUENT = 500_000
#: A pair of ids as one number: the id of A times this, plus the id of B.
IDS = 1 << 20

ALIGNED = ("key binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups string, links map<long, long>")
MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary.

    Printable signs of Latin-1 stand for themselves; the other bytes are
    written, in order, as the letters from U+0100 on.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Aligns words and remembers them. A word is (tokens of A, of B, groups, links, groups as text, linked pairs)."""

    def __init__(self, byte_tokenizer: bytes, piece_model: bytes):
        import sentencepiece

        self.encoder = tokens.Encoder(byte_tokenizer, names_are_text=True, memory=PARTS_MEMORY)
        letters = byte_letters()
        vocabulary = self.encoder.tokenizer.get_vocab()
        self.a_bytes = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items() if all(c in letters for c in token)}
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(names)]
        self.space = self.pieces.piece_to_id("▁")
        self.a_sizes = {i: len(x) for i, x in self.a_bytes.items()}
        self.b_sizes = [len(x) for x in self.b_bytes]
        self.known: dict[str, tuple | None] = {}
        self.used = 0

    def groups(self, a: list[int], b: list[int], text: bytes) -> tuple | None:
        """The alignment of one word, or None if its tokens don't spell it."""
        if b"".join(map(self.a_bytes.__getitem__, a)) != text or b"".join(map(self.b_bytes.__getitem__, b)) != text:
            return None
        a_sizes, b_sizes = list(map(self.a_sizes.__getitem__, a)), list(map(self.b_sizes.__getitem__, b))
        if a_sizes == b_sizes:
            pairs = [x * IDS + y for x, y in zip(a, b)]
            return len(a), len(b), len(a), len(a), ";".join([f"{x}|{y}" for x, y in zip(a, b)]), array("q", pairs).tobytes()
        found, pairs = [], []
        i = j = first_i = first_j = 0
        end_a, end_b = a_sizes[0], b_sizes[0]
        while True:
            pairs.append(a[i] * IDS + b[j])
            if end_a == end_b:
                found.append(f"{','.join(map(str, a[first_i:i + 1]))}|{','.join(map(str, b[first_j:j + 1]))}")
                i, j = i + 1, j + 1
                if i == len(a):
                    break
                first_i, first_j = i, j
                end_a, end_b = end_a + a_sizes[i], end_b + b_sizes[j]
            elif end_a < end_b:
                i += 1
                end_a += a_sizes[i]
            else:
                j += 1
                end_b += b_sizes[j]
        return len(a), len(b), len(found), len(pairs), ";".join(found), array("q", pairs).tobytes()

    def align(self, words: set[str]) -> dict[str, tuple | None]:
        """Words stand behind a space, but for those that begin with white space of their own."""
        exact = [w for w in words if w[0] == " "]
        cut = [w for w in words if w[0] != " "]
        a = {**dict(zip(exact, self.encoder.whole(exact))), **self.encoder.word_ids(cut)}
        # This tokenizer puts a space before what it gets, which a line break must not have.
        b = self.pieces.encode([w[1:] if w[0] == " " else w for w in [*exact, *cut]], num_threads=1)
        found = {}
        for word, ids in zip([*exact, *cut], b):
            if word[0] == "\n":
                ids = ids[1:] if ids[0] == self.space else []
            text = (word if word[0] in " \n" else f" {word}").encode()
            found[word] = self.groups(array("I", a[word]).tolist(), ids, text)
        return found

    def measure(self, texts: list[str]) -> Iterator[tuple]:
        """n_a, n_b, n_groups, n_links, groups and links (pairs of ids and how often each is linked) of each text."""
        parts = [tokens.words(t) if t else [] for t in texts]
        for ws in parts:
            if ws and ws[0][:1].isspace():
                ws[0] = f" {ws[0]}"
        different = set().union(*parts)
        new = self.align(different.difference(self.known))
        self.known.update(new)
        words = {w: self.known[w] for w in different}
        for word, found in new.items():
            keep = self.used < MEMORY and len(word) <= tokens.MAX_WORD_CHARS
            self.used += keep * (ENTRY + len(word) + (len(found[4]) + len(found[5]) if found else 0))
            if not keep:
                del self.known[word]
        number = {w: i for i, w in enumerate(words)}
        sizes = np.array([x[:4] if x else (0, 0, 0, 0) for x in words.values()], dtype=np.int64).reshape(-1, 4)
        spelled = np.array([x is not None for x in words.values()], dtype=bool)
        pairs = np.frombuffer(b"".join(x[5] for x in words.values() if x), dtype="<i8")
        starts = np.cumsum(sizes[:, 3]) - sizes[:, 3]
        groups = {w: x[4] for w, x in words.items() if x}
        for ws in parts:
            at = np.fromiter(map(number.__getitem__, ws), dtype=np.int64, count=len(ws))
            if not ws or not spelled[at].all():
                yield 0, 0, 0, 0, "", ()
                continue
            once, times = np.unique(at, return_counts=True)
            n = sizes[once, 3]
            places = np.repeat(starts[once] - np.cumsum(n) + n, n) + np.arange(n.sum())
            linked, of = np.unique(pairs[places], return_inverse=True)
            counts = np.bincount(of, np.repeat(times, n)).astype(np.int64)
            yield *sizes[at].sum(axis=0).tolist(), ";".join(map(groups.__getitem__, ws)), (linked, counts)


@lru_cache(maxsize=1)
def aligner(byte_tokenizer: bytes, piece_model: bytes) -> Aligner:
    return Aligner(byte_tokenizer, piece_model)


def align_texts(texts: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """The alignment of each row of ``texts`` (key, copies, text): token, group and link counts, groups and links.

    groups has the ids of A and B as text, like ``a1,a2|b1;a3|b2,b3``. links maps
    each linked pair of ids, as one number, to how often the text links it. Texts
    that are missing or empty, or whose tokens don't spell them, have none.
    """
    a, b = (tokens.shared(texts.sparkSession, path) for path in (byte_tokenizer, piece_model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = aligner(a.value, b.value).measure
        for batch in tokens.slices(batches, SLICE):
            *sizes, groups, links = zip(*measure(tokens.texts(batch.column("text"))))
            ends = np.cumsum([0, *(len(x[0]) if x else 0 for x in links)])
            none = np.array([], dtype=np.int64)
            keys, values = (np.concatenate([none, *(x[i] for x in links if x)]) for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("copies"), *(pa.array(x, pa.int64()) for x in sizes), pa.array(groups, pa.string()),
                 pa.MapArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys), pa.array(values))],
                [c.split()[0] for c in ALIGNED.replace("<long, long>", "").split(", ")])

    return texts.select("key", "copies", "text").mapInArrow(align, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all texts, copies counted: pair, n, and whether its id of B has no more frequent one."""
    pairs = aligned.select("copies", F.explode("links").alias("pair", "times"))
    counts = settled(pairs.groupBy("pair").agg(F.sum(F.col("copies") * F.col("times")).alias("n")))
    # One row for each id of B that occurs, so never more than its vocabulary.
    most = counts.groupBy((F.col("pair") % IDS).alias("b")).agg(F.max("n").alias("most"))
    return counts.join(F.broadcast(most), F.col("pair") % IDS == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def usual_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """For each key of ``aligned``: n_best, its links whose pair is ``best``, and count_sum, the counts of all its links added up.

    The most frequent pairs, whose number is fixed, are looked up where the
    links lie; only the others are shuffled.
    """
    frequent = counts.orderBy(F.col("n").desc(), "pair").limit(FREQUENT).toPandas().sort_values("pair")
    sent = aligned.sparkSession.sparkContext.broadcast(
        tuple(frequent[c].to_numpy() for c in ("pair", "n", "best")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = sent.value
        for batch in tokens.slices(batches, SLICE):
            links = batch.column("links")
            ends = links.offsets.to_numpy()
            linked, times = (x.to_numpy()[ends[0]:ends[-1]] for x in (links.keys, links.items))
            row = np.repeat(np.arange(len(links)), np.diff(ends))
            at = np.minimum(np.searchsorted(pairs, linked), max(len(pairs) - 1, 0))
            hit = pairs[at] == linked if len(pairs) else np.zeros(len(linked), dtype=bool)
            at, rest = at[hit], np.flatnonzero(~hit)
            sums = np.zeros((2, len(links)), dtype=np.int64)
            np.add.at(sums[0], row[hit], times[hit] * best[at])
            np.add.at(sums[1], row[hit], times[hit] * n[at])
            keys = batch.column("key")
            # A text's own row has a negative number instead of a pair, so that these rows spread over all tasks.
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([keys, keys.take(pa.array(row[rest]))]),
                 pa.array(np.concatenate([-1 - np.arange(len(links)), linked[rest]])),
                 pa.array(np.concatenate([np.zeros(len(links), dtype=np.int64), times[rest]])),
                 *(pa.array(np.concatenate([x, np.zeros(len(rest), dtype=np.int64)])) for x in sums)],
                ["key", "pair", "times", "n_best", "count_sum"])

    found = aligned.select("key", "links").mapInArrow(look_up, "key binary, pair long, times long, n_best long, count_sum long")
    joined = found.join(counts, "pair", "left")
    return joined.groupBy("key").agg(
        F.sum(F.col("n_best") + F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("count_sum") + F.coalesce(F.col("n") * F.col("times"), F.lit(0))).alias("count_sum"))


def align_documents(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """doc_id of every row of ``docs`` (doc_id, text), with the measures of its text and a digest of its groups.

    Every row stays, also those without doc_id or text, and repeated ones.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.groupBy(text.alias("text")).agg(F.count(F.lit(1)).alias("copies"))
    folder = work_dir(spark, "aligned-texts")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    (align_texts(texts.select(F.unhex(F.md5("text")).alias("key"), "copies", "text"), byte_tokenizer, piece_model)
     .withColumn("groups_sha256", digest).drop("groups").write.option("compression", "zstd").parquet(folder))
    aligned = spark.read.parquet(folder)
    measures = aligned.drop("links", "copies").join(usual_links(aligned, pair_counts(aligned)), "key")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.md5(text)).alias("key"))
    total = aligned.agg(F.sum("copies")).first()[0] or 0
    heavy = [r["key"] for r in aligned.where(F.col("copies") > max(HEAVY_SHARE * total, 1)).select("key").collect()]
    return spread_join(rows, measures, "key", heavy, F.col("doc_id")).select("doc_id", *MEASURES, "groups_sha256")


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, and how usual its links are."""
    return align_documents(documents.read(spark, tables_dir), tokens.tokenizer_path(BYTE_TOKENIZER),
                           tokens.tokenizer_path(PIECE_MODEL))
