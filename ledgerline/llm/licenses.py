"""License notices in texts, by voting on diagonals.

Texts and known notices are cut into pairs of neighbouring words. Every pair
of a text that also occurs in a notice votes for the offset between the two
places: the diagonal. A notice that stands in a text unchanged puts all its
votes on one diagonal; an added or missing word moves the rest to a
neighbouring one. Neighbouring diagonals are therefore merged. A notice counts as
found where enough of its pairs stand in their order within about its length.

The notices are a small fixed table that is sent to all tasks. A text leaves
its task only as its few votes, and as one row with its number of words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import documents


@dataclass(frozen=True)
class Notice:
    """Words of a license notice and its label. An exact one is a phrase that must stand unchanged."""

    label: str
    text: str
    exact: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()


#: Phrases that name a license or a reservation, then the usual wording of common notices.
NOTICES = (
    Notice("cc-by", "cc by", exact=True),
    Notice("gpl", "general public license", exact=True),
    Notice("reserved", "all rights reserved", exact=True),
    Notice("apache-2.0", "licensed under the apache license version 2 0"),
    Notice("mit", "released under the mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("gpl", "this work is licensed under the gnu general public license"),
    Notice("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Notice("cc-by", "this work is licensed under a creative commons attribution license"),
)
#: Share of a notice's word pairs that must be found, and words that may be added or missing.
MIN_SHARE = 0.7
SLACK = 2


def pair_hashes(ws: Column) -> Column:
    n = F.greatest(F.size(ws) - 1, F.lit(0))
    return F.zip_with(F.slice(ws, F.lit(1), n), F.slice(ws, F.lit(2), n), lambda a, b: F.xxhash64(a, b))


def notice_pairs(spark: SparkSession, notices: tuple[Notice, ...]) -> DataFrame:
    """pair, notice (its number) and step (the pair's place in it); notice -1 stands for a text as a whole."""
    rows = [(i, step, a, b) for i, n in enumerate(notices) for step, (a, b) in enumerate(zip(n.words, n.words[1:]))]
    return spark.createDataFrame([*rows, (-1, 0, "", "")], "notice int, step int, a string, b string").select(
        F.xxhash64("a", "b").alias("pair"), "notice", "step")


def verified(votes: Column, size: Column) -> Column:
    """The best place of a notice among its votes (place, step; sorted): share of its ``size`` pairs in order, and start.

    Each vote is tried as the first pair. Those that follow count while they
    continue the notice and lie within its length and SLACK more words.
    """

    def pairs_from(first: Column, i: Column) -> Column:
        seen = F.aggregate(
            F.slice(votes, i + 2, 2 * (size + SLACK)), F.struct(first["step"].alias("step"), F.lit(1).alias("n")),
            lambda seen, x: F.when((x.step > seen.step) & (x.place < first["place"] + size + SLACK),
                                   F.struct(x.step.alias("step"), (seen.n + 1).alias("n"))).otherwise(seen))
        return F.struct((seen.n / size).alias("share"), (-first["place"]).alias("before"))

    return F.array_max(F.transform(votes, pairs_from))


def find(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, text: str = "text") -> DataFrame:
    """Each row of ``docs``, as the column row without its text, with n_words and found.

    found is an array of (notice, start, share, exact): the notice's number,
    the first word of the place (from 0), the share of its word pairs found,
    and the starts of unchanged occurrences. It is empty where nothing is
    found. A null text has no words. Repeated rows are looked at one by one.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    cut = docs.select(F.monotonically_increasing_id().alias("at"), F.struct(*others).alias("row"), documents.words(F.col(text)).alias("ws"))
    # The first pair is that of the empty words: it stands for the text as a whole and carries its columns.
    hashed = cut.select("at", "row", F.size("ws").alias("n_words"), F.concat(
        F.array(F.xxhash64(F.lit(""), F.lit(""))), pair_hashes(F.col("ws"))).alias("pairs"))
    pairs = hashed.select("at", "row", "n_words", F.posexplode("pairs").alias("place", "pair"))
    votes = pairs.join(F.broadcast(notice_pairs(docs.sparkSession, notices)), "pair")
    whole = F.col("notice") == -1
    votes = votes.select("at", "notice", "step", (F.col("place") - 1 - F.col("step")).alias("diagonal"),
                         F.when(whole, F.struct("row", "n_words")).alias("text")).repartition("at")
    diagonals = votes.groupBy("at", "notice", "diagonal").agg(F.collect_set("step").alias("steps"), F.first("text").alias("text"))
    in_order = Window.partitionBy("at", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > SLACK, F.lit(True))
    size = F.array(*[F.lit(len(n.words) - 1) for n in notices])[F.greatest("notice", F.lit(0))]
    votes_of = F.transform("steps", lambda step: F.struct((F.col("diagonal") + step).alias("place"), step.alias("step")))
    bands = (diagonals.withColumn("apart", apart.cast("int")).withColumn("band", F.sum("apart").over(in_order))
             .groupBy("at", "notice", "band").agg(
                 F.first("text").alias("text"), F.first(size).alias("size"),
                 F.sort_array(F.flatten(F.collect_list(votes_of))).alias("votes"),
                 F.collect_list(F.when(F.size("steps") == size, F.col("diagonal"))).alias("exact")))
    # Only bands with enough different pairs are worth a closer look.
    enough = F.size(F.array_distinct(F.transform("votes", lambda v: v.step))) >= MIN_SHARE * F.col("size")
    bands = bands.withColumn("best", F.when(enough & (F.col("notice") >= 0), verified(F.col("votes"), F.col("size")))).withColumns(
        {"share": F.coalesce("best.share", F.lit(0.0)), "start": -F.col("best.before")})
    must_be_exact = F.array(*[F.lit(n.exact) for n in notices])[F.greatest("notice", F.lit(0))]
    good = (F.col("notice") >= 0) & F.when(must_be_exact, F.size("exact") > 0).otherwise(F.col("share") >= MIN_SHARE)
    return (bands.groupBy("at").agg(
        F.max_by("text", F.col("text").isNotNull()).alias("text"),
        F.collect_list(F.when(good, F.struct("notice", "start", "share", "exact"))).alias("found"))
        .select("text.row", "text.n_words", "found"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document; score is the largest share of a notice found."""
    found = find(documents.read(spark, tables_dir).select("doc_id", "text"))
    labels = F.array(*[F.lit(n.label) for n in NOTICES])
    phrase = F.array(*[F.lit(n.exact) for n in NOTICES])
    phrases = F.filter("found", lambda x: phrase[x.notice])
    starts = F.flatten(F.transform(phrases, lambda x: x.exact))

    def listed(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: labels[x.notice]))), ",")

    return found.select(
        "row.doc_id", F.col("n_words").cast("long").alias("n_words"), F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        listed(phrases).alias("base_labels"), listed(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x.share)), F.lit(0.0)).alias("score"))
