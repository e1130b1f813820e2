"""Rules for text quality, kept in a ledger of failure bits.

Every text is measured once, and every rule is judged once from the measures.
The ledger stores the measures and one number per document, whose bits say
which rules it fails. A policy is a set of rules under a version name. Applying
another policy, or finding out what a rule alone removes, then takes only
bitwise operations on the ledger, and no text is read again.

All of this is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from . import documents

#: Name of each rule and when a text fails it. A rule's place is its bit, so new rules go to the end and old ones stay.
RULES = (
    ("few_words", "n_words < 50"),
    ("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "n_dup_lines > 2 and 10 * n_dup_lines > 3 * n_lines"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    ("few_letters", "10 * n_letter_words < 7 * n_words"),
    ("capitals", "2 * n_capitals > n_letters"),
)
#: The rules that a text must pass to be kept, by version of the policy.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "1": tuple(name for name, _ in RULES),
}
CURRENT = "1"

SPACES = " \t\n\x0b\f\r"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letter_words", "n_letters", "n_capitals"]


def _size(array: Column) -> Column:
    return F.size(array).cast("long")


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``docs`` but for the text, as the column row, with the MEASURES of each text.

    Words are separated by ASCII white space. n_lines counts lines with a word,
    n_dup_lines those equal to an earlier one. n_repeat_words counts the words that
    lie in a run of three words found at least twice. A null text has no words.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    trimmed = F.btrim(whole, F.lit(SPACES))
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    cut = docs.select(
        F.struct(*others).alias("row"), whole.alias("text"),
        F.filter(F.split(trimmed, r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("ws"),
        F.filter(F.split(whole, "\n", -1), lambda x: F.btrim(x, F.lit(SPACES)) != "").alias("lines"))
    ws, windows = F.col("ws"), F.greatest(F.size("ws") - 2, F.lit(0))
    runs = F.transform(F.slice(ws, F.lit(1), windows), lambda w, i: F.struct(
        F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2)).alias("run"), i.alias("at")))
    counted = cut.select(
        "row", _size(ws).alias("n_words"), F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _size(F.col("lines")).alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _size(F.filter(ws, lambda w: w.rlike(r"\p{L}"))).alias("n_letter_words"),
        F.regexp_count("text", F.lit(r"\p{L}")).cast("long").alias("n_letters"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.sort_array(runs).alias("runs"))
    # Equal runs are neighbours now. Their places, in order, tell how many words they cover together.
    runs = F.col("runs")
    again = F.filter(runs, lambda x, i: F.coalesce(
        (x.run == F.get(runs, i + 1).run) | (i > 0) & (x.run == F.get(runs, i - 1).run), F.lit(False)))
    return counted.withColumn("places", F.sort_array(F.transform(again, lambda x: x["at"]))).select("row", *[
        F.aggregate("places", F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
                    lambda seen, at: F.struct(at.alias("last"), (seen.n + F.least(at - seen["last"], F.lit(3))).alias("n")),
                    lambda seen: seen.n).alias(c) if c == "n_repeat_words" else F.col(c) for c in MEASURES])


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``measured`` with failed: a number whose bit i is set if the text fails rule i of RULES."""
    bits = [F.when(F.expr(fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, (_, fails) in enumerate(RULES)]
    return measured(docs, text).withColumn("failed", sum(bits[1:], bits[0]))


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << i for i, (name, _) in enumerate(RULES) if name in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes all rules of a policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy)).cast("long")) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: rule, n_failed, and n_alone, the documents that would be kept without it.

    Documents with the same failures are counted first, so at most one row for
    each combination that occurs is looked at rule by rule.
    """
    failed = F.col("failed").bitwiseAND(F.lit(mask(policy)).cast("long"))
    combinations = rows.groupBy(failed.alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                      for i, (name, _) in enumerate(RULES) if name in POLICIES[policy]])
    each = combinations.select("failed", "n", F.inline(rules))
    hit = F.col("failed").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("n_failed"),
                                    F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_alone"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document, whether the base rules and the current policy keep it, and which rule alone removes it."""
    folder = work_dir(spark, "rule-ledger")
    ledger(documents.read(spark, tables_dir).select("doc_id", "text")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    alone = F.when(F.bit_count(F.col("failed").bitwiseAND(F.lit(mask(CURRENT)).cast("long"))) == 1, F.element_at(
        F.array(*[F.lit(name) for name, _ in RULES]), F.log2("failed").cast("int") + 1))
    return rows.join(F.broadcast(ablation(rows, CURRENT)), alone == F.col("rule"), "left").select(
        "row.doc_id", *MEASURES, (~passes("base")).alias("base_failed"), passes(CURRENT).alias("kept"), "failed",
        F.col("rule").alias("only_rule"), F.col("n_alone").alias("only_rule_documents"))
