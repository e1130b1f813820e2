"""Reading the text tables that the operators of this package work on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path

_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_KELVIN = "\u212a"  # the one sign outside ASCII whose lower case is an ASCII letter


def read(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def sampled(rows: DataFrame, label: str, size: int) -> tuple[DataFrame, dict]:
    """About ``size`` rows of each value of ``label``, and how many rows each value has in all.

    Rows are chosen by a hash of their doc_id, so a run can be repeated. Rows
    without label or doc_id are left out.
    """
    rows = rows.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    counts = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return rows.limit(0), counts
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, size / n)])
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col(label)] * 1_000_000), counts


def fold(folds: int) -> Column:
    """A document's fold from 0 on: the CRC-32 of its doc_id, written as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and other characters outside ASCII, in lower case; none for null."""
    plain = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit(_KELVIN), F.lit("\ufffd")))
    return F.filter(F.split(plain, _BREAKS), lambda w: w != "")
