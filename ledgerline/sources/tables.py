"""Reading the raw input tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import schemas


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Give ``df`` the declared column names and types, keeping unknown columns.

    Declared columns are matched case-insensitively, renamed to the declared
    spelling and cast (safely: unconvertible values become null); declared
    columns that are missing are added as typed nulls. Columns the schema does
    not name pass through after the declared ones.
    """
    by_lower = {c.lower(): c for c in df.columns}
    declared = []
    used = set()
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            declared.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        used.add(src)
        current = df.schema[src].dataType
        expr = F.col(f"`{src}`")
        if current != field.dataType:
            expr = expr.try_cast(field.dataType)
        declared.append(expr.alias(field.name))
    extras = [F.col(f"`{c}`") for c in df.columns if c not in used]
    return df.select(*declared, *extras)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table (Parquet) of ``tables_dir`` under its declared schema."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return conform(df, schemas.RAW[name])


def cardholders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "cardholders")


def card_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "card_txns")


def bank_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "bank_branches")


def loan_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "loan_apps")


def loan_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "loan_feed")


def loan_feed_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "loan_feed_urls")


def account_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "account_edits")


def account_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "account_requests")
