"""Document fingerprints from the informative terms of a text (I-Match).

Terms that very many documents share say little, and terms that hardly any
document repeats are mostly noise. A fingerprint keeps the distinct terms
between the two, in order, and hashes several randomised subsets of them. A
changed term only changes the subsets that hold it.

Texts differ in length, so each family of subsets is nested: every subset has
about half the terms of the one before. A text uses the sparsest subset of a
family that still holds any of its terms. The share of families in which two
texts have the same hash then falls evenly with the share of terms they do not
have in common, for short and for long texts.

Copies of a text count as one document, so that a text does not lose its terms
by being copied often.

The lexicon of informative terms is bounded: a term has to be in a given share
of the documents, so there are at most (distinct terms per document) / share
of them, however large the corpus. It is sent to all tasks; texts stay where
they are, and only the kept terms are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import settled
from . import documents

#: Shares of all distinct texts that a term may occur in, and the fewest texts.
MIN_SHARE, MAX_SHARE = 0.0005, 0.05
MIN_DOCUMENTS = 2
FAMILIES = 16
#: Repeated texts whose hashes and numbers of copies (16 bytes each) may be sent to every executor.
MAX_BROADCAST = 1_000_000


def _terms(text: Column) -> Column:
    return F.array_distinct(F.transform(documents.words(text), lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, text: str = "text") -> DataFrame:
    """Hashes (term) of the terms whose document frequency lies in the band, counted over all distinct texts of ``docs``.

    Each of c copies of a text counts as 1 / c, so texts need not be shuffled to
    be told apart; only their hashes are.
    """
    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")).select("text", F.xxhash64("text").alias("content"))
    contents = settled(texts.groupBy("content").agg(F.count(F.lit(1)).alias("copies")))
    n = contents.count()
    repeated = contents.where(F.col("copies") > 1)
    side = F.broadcast(repeated) if repeated.count() <= MAX_BROADCAST else repeated
    part = F.lit(1.0) / F.coalesce("copies", F.lit(1))
    counts = (texts.join(side, "content", "left").select(part.alias("part"), F.explode(_terms(F.col("text"))).alias("term"))
              .groupBy("term").agg(F.round(F.sum("part")).alias("n")))
    return settled(counts.where(F.col("n").between(max(MIN_DOCUMENTS, MIN_SHARE * n), max(MIN_DOCUMENTS, MAX_SHARE * n)))
                   .select("term"))


def _subset_hash(terms: Column, family: int) -> Column:
    """Hash of the ordered terms in the family's sparsest subset that holds any of them.

    A term is in the subset of level n if its number in this family ends with n zero bits.
    """
    def add(acc: Column, term: Column) -> Column:
        number = F.shiftrightunsigned(F.xxhash64(term, F.lit(family)), 1)
        level = F.bit_count(number.bitwiseAND(-number) - 1)
        return (F.when(level > acc.level, F.struct(level.alias("level"), F.xxhash64(term).alias("hash")))
                .when(level == acc.level, F.struct(level.alias("level"), F.xxhash64(acc.hash, term).alias("hash")))
                .otherwise(acc))

    start = F.struct(F.lit(-1).alias("level"), F.lit(0).cast("long").alias("hash"))
    return F.aggregate(terms, start, add, lambda acc: acc.hash)


def fingerprints(docs: DataFrame, terms: DataFrame, text: str = "text", dealt_by: str | None = None) -> DataFrame:
    """``docs`` as the column row (all columns but the text) with its fingerprint, an array of FAMILIES numbers.

    A text without any lexicon term is told by all of its terms, so equal texts
    always have equal fingerprints. A null text counts as empty. ``dealt_by``
    names a column that ``docs`` is already partitioned by; the terms of a text
    then meet where it lies, without a shuffle.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    place = F.col(dealt_by) if dealt_by else F.lit(0)
    cut = docs.select(place.alias("place"), F.monotonically_increasing_id().alias("at"), F.struct(*others).alias("row"), _terms(F.col(text)).alias("own"))
    # The term 0 stands for the text as a whole and carries its columns.
    whole = F.struct("row", F.xxhash64(F.sort_array("own")).alias("all"))
    exploded = cut.select("place", "at", whole.alias("whole"), F.concat(F.array(F.lit(0).cast("long")), "own").alias("own")).select(
        "place", "at", "whole", F.explode("own").alias("term"))
    marked = terms.unionByName(terms.sparkSession.range(1).select(F.lit(0).cast("long").alias("term")))
    kept = exploded.join(F.broadcast(marked), "term").select(
        "place", "at", F.when(F.col("term") == 0, F.col("whole")).alias("whole"), F.when(F.col("term") != 0, F.col("term")).alias("term"))
    texts = kept.groupBy("place", "at").agg(F.first("whole", ignorenulls=True).alias("whole"),
                                   F.sort_array(F.collect_set("term")).alias("terms"))
    hashes = F.array(*[_subset_hash(F.col("terms"), i) for i in range(FAMILIES)])
    alone = F.array_repeat(F.col("whole.all"), FAMILIES)
    return texts.select("whole.row", F.when(F.size("terms") > 0, hashes).otherwise(alone).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of families in which two fingerprints agree, from 0 to 1."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / FAMILIES


def written(fingerprint: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits for each family."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x), 16, "0"))), "")
