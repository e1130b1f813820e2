"""Removal of lines that a site repeats on many of its pages.

Menus, notices and other page furniture show up as lines that a large share of
one site's pages carry. For every site the pages that contain a line are
divided by all pages of the site; lines above the allowed share go. Exact
copies of a page count once on both sides of the division, so a page that was
merely crawled many times does not turn its own text into boilerplate.

Only hashes and counts are shuffled. They are combined in every task first, so
a site or line that holds a large part of all rows stays a few rows per task.
What is joined back is one short list per site: a site with P pages of L lines
on average can have at most L / max_share lines above the share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import settled
from . import documents

#: Lines of a whole site stand on about a tenth of its pages or more, ordinary sentences on less than a twentieth.
MAX_SHARE = 0.065
MIN_PAGES = 5
#: Line hashes that may be sent to every executor (8 bytes each), and the parts of a site beyond that.
MAX_BROADCAST = 1_000_000
SALTS = 64


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def repeated_lines(pages: DataFrame, site: str = "source", text: str = "text",
                   max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """The boilerplate of each site: columns site and lines (their hashes).

    A line counts once per page however often the page repeats it. Blank lines
    and pages without a site are left out.
    """
    hashed = pages.where(F.col(site).isNotNull()).select(
        F.col(site).alias("site"), F.xxhash64(text).alias("page"),
        F.array_distinct(F.transform(F.filter(_lines(F.col(text)), lambda x: F.trim(x) != ""),
                                     lambda x: F.xxhash64(x))).alias("lines"))
    # A page's own row has no line, so that the page total comes from the same scan.
    marks = hashed.select("site", "page", F.explode(
        F.concat(F.array(F.lit(None).cast("long")), "lines")).alias("line")).distinct()
    counts = settled(marks.groupBy("site", "line").agg(F.count(F.lit(1)).alias("n"))
                               .where(F.col("line").isNull() | (F.col("n") >= min_pages)))
    totals = counts.where(F.col("line").isNull()).select("site", F.col("n").alias("pages"))
    return (counts.where(F.col("line").isNotNull()).join(totals, "site")
            .where(F.col("n") > F.col("pages") * max_share)
            .groupBy("site").agg(F.collect_list("line").alias("lines")))


def _with_lines(rows: DataFrame, key: Column, found: DataFrame) -> DataFrame:
    """``rows`` left joined with ``found`` (the lines of each site).

    Short lists are broadcast. Beyond MAX_BROADCAST entries in all, rows are
    dealt by site and one of SALTS numbers, so that a site with a large part of
    all rows is spread over many tasks.
    """
    entries = found.agg(F.sum(F.size("lines") + 1)).first()[0] or 0
    if entries <= MAX_BROADCAST:
        return rows.join(F.broadcast(found), key == F.col("site"), "left")
    salted = found.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("at", F.monotonically_increasing_id() % SALTS).join(
        salted, (key == F.col("site")) & (F.col("at") == F.col("salt")), "left")


def drop_repeated_lines(pages: DataFrame, site: str = "source", text: str = "text", max_share: float = MAX_SHARE,
                        min_pages: int = MIN_PAGES, dropped: str | None = None) -> DataFrame:
    """``pages`` with the boilerplate lines of their site taken out of the text.

    Every row and every column stays; the other lines keep their order and
    blank lines stay. A line goes if more than ``max_share`` of the site's
    pages, and at least ``min_pages`` of them, contain it. Rows without a site
    or a text are returned as they are. A page of nothing but boilerplate
    becomes an empty text. ``dropped`` names a new column for the number of lines taken out.
    """
    found = settled(repeated_lines(pages, site, text, max_share, min_pages))
    joined = _with_lines(pages.select(F.struct("*").alias("row")), F.col(f"row.{site}"), found)
    kept = F.filter(_lines(F.col(f"row.{text}")), lambda x: ~F.array_contains("lines", F.xxhash64(x)))
    changed = F.col("lines").isNotNull() & F.col(f"row.{text}").isNotNull()
    rows = joined.select("row", F.when(changed, kept).alias("kept"))
    value = F.coalesce(F.array_join("kept", "\n"), F.col(f"row.{text}"))
    left_out = F.when(F.col("kept").isNull(), 0).otherwise(F.size(_lines(F.col(f"row.{text}"))) - F.size("kept"))
    return rows.select(*[value.alias(c) if c == text else F.col(f"row.`{c}`") for c in pages.columns],
                       *([left_out.alias(dropped)] if dropped else []))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document, without the lines that its source repeats on more than MAX_SHARE of its pages."""
    docs = documents.read(spark, tables_dir).select("doc_id", "source", "text", F.size(_lines(F.col("text"))).alias("n_lines"))
    return drop_repeated_lines(docs, dropped="n_dropped")
