"""Account jobs: customer lookup, current customer table, applying and auditing edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import edits, holders
from ..operators.picking import latest_update_first, pick_one
from ..schemas import CUSTOMER_COLUMNS
from ..session import work_dir
from ..sources import tables
from . import inputs

DEFAULT_SSN = 900000001


def lookup_one_per_ssn(customers: DataFrame) -> DataFrame:
    """Per SSN the row a lookup shows: lowest card number (null last), then latest update."""
    others = [c for c in CUSTOMER_COLUMNS if c != "SSN"]
    return pick_one(
        customers, ["SSN"],
        [F.col("CREDIT_CARD_NO").isNull(), "CREDIT_CARD_NO", latest_update_first(F.col("LAST_UPDATED")), *others],
        others,
    ).select(*CUSTOMER_COLUMNS)


def customer_lookup(spark: SparkSession, tables_dir: str, ssn: int = DEFAULT_SSN) -> DataFrame:
    """All account details of one customer by SSN: at most one row."""
    rows = inputs.customers(spark, tables_dir).where(F.col("SSN") == F.lit(ssn))
    return lookup_one_per_ssn(rows)


def customer_current_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each person-and-card row, repeats removed."""
    return holders.current_customers(inputs.customers(spark, tables_dir))


def customer_edit_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every requested edit: applied, superseded, or rejected and why."""
    audit = edits.audit_edits(tables.account_edits(spark, tables_dir),
                              inputs.customers(spark, tables_dir))
    return audit.select("SSN", "SEQ", "FIELD", "OUTCOME")


def update_customers(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Apply the edit table to the customer table and publish a new table version.

    Rejected edits (unknown field or unconvertible value) go to
    ``<target>/rejected_edits`` with their reason. The updated customers are
    written to ``<target>/customers``, a fresh folder, never over the table
    being read, and returned read back.
    """
    customers = inputs.customers(spark, tables_dir)
    raw_edits = tables.account_edits(spark, tables_dir)
    base = target or work_dir(spark, "customer_versions")
    audit = edits.audit_edits(raw_edits, customers)
    (audit.where(F.col("OUTCOME").isin("unknown_field", "bad_value"))
     .select("SSN", "SEQ", "FIELD", "NEW_VALUE", F.col("OUTCOME").alias("REASON"))
     .write.mode("errorifexists").parquet(f"{base}/rejected_edits"))
    edits.apply_edits(customers, raw_edits).write.mode("errorifexists").parquet(f"{base}/customers")
    return spark.read.parquet(f"{base}/customers")
