"""Secret scanning over many versions of files, with a ledger of what was scanned.

Every version of a file is addressed by the SHA-256 of its content. The ledger
holds one row per scanned pair of content and rule version, with the places
found (none, for clean content). A scan therefore reads only content or rules
that the ledger has not seen, once, however many paths and commits carry it;
the findings are then joined back to every path. Changing a rule means giving
it a new version: only that rule runs again.

Places are code point offsets [start, end). They are derived from the matches
and the text between them, so everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from . import documents


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts if ``value`` (a pattern for its last part) fits."""

    kind: str
    version: int
    pattern: str
    value: str | None = None

    @property
    def id(self) -> str:
        return f"{self.kind}@{self.version}"


#: Assignments of six or more characters, cloud access keys and long hex strings,
#: then tokens whose issuers publish their format.
RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         r"""^[A-Za-z_]+["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}$"""),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private_key", 1, r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    Rule("code_host", 1, r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
BASE_KINDS = ("assign", "access", "hex")
NO_SPANS = "array<struct<start:int,end:int>>"


def spans(text: Column, rule: Rule) -> Column:
    """Places of a rule's matches: leftmost first, not overlapping."""
    gaps = F.split(text, rule.pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,match:string>>").alias("got"))

    def add(acc: Column, pair: Column) -> Column:
        begin = acc.at + F.length(pair.gap)
        end = begin + F.length(pair.match)
        return F.struct(end.alias("at"), F.concat(
            acc.got, F.array(F.struct(begin.alias("start"), end.alias("end"), pair.match.alias("match")))).alias("got"))

    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), matches.alias("match")), lambda x: x.match.isNotNull())
    found = F.aggregate(pairs, start, add, lambda acc: acc.got)
    if rule.value:
        found = F.filter(found, lambda x: x.match.rlike(rule.value))
    placed = F.transform(found, lambda x: F.struct(x.start.alias("start"), x.end.alias("end")))
    return F.when(text.rlike(rule.pattern), placed).otherwise(F.array().cast(NO_SPANS))


def addressed(files: DataFrame, text: str = "text") -> DataFrame:
    """``files`` as columns row (all of its own), content and blob; a null text is empty content."""
    content = F.coalesce(F.col(f"row.{text}"), F.lit(""))
    return files.select(F.struct("*").alias("row")).select("row", content.alias("content"),
                                                          F.sha2(content, 256).alias("blob"))


def scan(files: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
         text: str = "text") -> DataFrame:
    """Ledger rows (blob, rule, spans) for the pairs that ``ledger`` does not hold yet.

    Append them to the ledger. Equal content is scanned once. An empty table
    of files gives no rows.
    """
    blobs = addressed(files.select(text), text).select("blob", "content").dropDuplicates(["blob"])
    todo = F.array(*[F.lit(r.id) for r in rules])
    if ledger is not None:
        seen = ledger.groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        blobs = blobs.join(seen, "blob", "left")
        todo = F.array_except(todo, F.coalesce("seen", F.array().cast("array<string>")))
    results = F.array(*[F.struct(F.lit(r.id).alias("rule"), F.when(F.array_contains("todo", r.id), spans(
        F.col("content"), r)).alias("spans")) for r in rules])
    return (blobs.select("blob", "content", todo.alias("todo")).where(F.size("todo") > 0)
            .select("blob", F.inline(results)).where(F.col("spans").isNotNull()))


def findings(files: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Each row of ``files`` (column row) with the places of all current rules in its content.

    found is an array of (start, order, kind, end) sorted by start, then by the
    order of the rules; it is empty for clean content and null for content
    that was never scanned.
    """
    known = F.create_map(*[x for i, r in enumerate(rules) for x in (
        F.lit(r.id), F.struct(F.lit(i).alias("order"), F.lit(r.kind).alias("kind")))])
    current = ledger.where(F.col("rule").isin([r.id for r in rules])).select("blob", known[F.col("rule")].alias("rule"), "spans")
    placed = F.transform("spans", lambda x: F.struct(
        x.start.alias("start"), F.col("rule.order").alias("order"), F.col("rule.kind").alias("kind"), x.end.alias("end")))
    by_blob = current.groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list(placed))).alias("found"))
    return addressed(files, text).select("row", "blob").join(by_blob, "blob", "left").select("row", "found")


def listed(found: Column) -> Column:
    """kind:start:end of each place, joined by commas."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def count_of(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda x: x.kind == kind)).cast("long")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the three common kinds, and all places.

    base_sha256 is a digest of the places of the common kinds, for comparing runs.
    """
    docs = documents.read(spark, tables_dir).select("doc_id", "text")
    folder = work_dir(spark, "secret-ledger")
    scan(docs).write.parquet(folder)
    report = findings(docs, spark.read.parquet(folder))
    base = F.filter("found", lambda x: x.kind.isin(*BASE_KINDS))
    return report.select(
        F.col("row.doc_id").alias("doc_id"),
        *[count_of(F.col("found"), k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
