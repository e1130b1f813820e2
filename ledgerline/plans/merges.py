"""Upsert jobs: merge incoming customers and transactions into stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_instant
from ..operators import cleaning, edits, merge
from ..operators.picking import latest_first, latest_update_first
from ..schemas import CUSTOMER_COLUMNS, TRANSACTION_COLUMNS
from ..session import settled, work_dir
from ..sources import tables
from ..sources.versioned import PartitionedStore


#: Transaction ids rise with time, so a batch touches the last few partitions of this many ids.
IDS_PER_PARTITION = 5_000_000
#: Customers and applications are spread by a hash of their key.
HASH_PARTITIONS = 64


def hash_partition(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(HASH_PARTITIONS))


def customer_order() -> list[Column | str]:
    """Latest LAST_UPDATED instant first (unreadable last), then other columns ascending."""
    others = [c for c in CUSTOMER_COLUMNS if c not in ("SSN", "CREDIT_CARD_NO")]
    return [latest_update_first(F.col("LAST_UPDATED")), *others]


def transaction_order() -> list[Column | str]:
    """Latest RECEIVED_AT first, then card, SSN, branch, type, value, day key ascending."""
    return [latest_first(F.col("RECEIVED_AT")), "CUST_CC_NO", "CUST_SSN", "BRANCH_CODE", "TRANSACTION_TYPE",
            "TRANSACTION_VALUE", "TIMEID", "TXN_DATE", "TXN_MONTH"]


def merge_customers(store: PartitionedStore, incoming_raw: DataFrame) -> DataFrame:
    """Clean an incoming cardholder batch and merge it into the stored customers by (SSN, card)."""
    return merge.merge_into_store(store, cleaning.clean_customers(incoming_raw), ["SSN", "CREDIT_CARD_NO"],
                                  customer_order(), CUSTOMER_COLUMNS, hash_partition("SSN"))


def edit_customers(store: PartitionedStore, raw_edits: DataFrame) -> DataFrame:
    """Apply field edits to the stored customers, rewriting only the partitions with people that they name.

    Edits count as in ``update_customers``. A person whose SSN is edited moves to the partition of the new one.
    """
    changes = settled(edits.latest_per_column(edits.valid_edits(raw_edits)))
    named = F.when(F.col("COLUMN_NAME") == "SSN", F.trim("NEW_VALUE").try_cast("long"))
    people = changes.select(F.explode(F.array("SSN", F.coalesce(named, F.col("SSN")))).alias("SSN"))
    touched = [r[0] for r in people.select(hash_partition("SSN").cast("int")).distinct().collect()]
    held = store.read(touched) if touched else None
    if held is not None:
        edited = edits.apply_winners(held, changes)
        store.replace(edited.withColumn("PART", F.coalesce(hash_partition("SSN"), F.lit(-1)).cast("int")))
    return store.current()


def merge_transactions(store: PartitionedStore, incoming_raw: DataFrame) -> DataFrame:
    """Clean an incoming transaction batch and merge it into the stored table by TRANSACTION_ID."""
    return merge.merge_into_store(store, cleaning.clean_transactions(incoming_raw), ["TRANSACTION_ID"],
                                  transaction_order(), TRANSACTION_COLUMNS,
                                  F.floor(F.col("TRANSACTION_ID") / IDS_PER_PARTITION))


def upsert_customers_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all cardholders into a stored customers table; the stored table read back."""
    store = PartitionedStore(spark, work_dir(spark, "customers_store"))
    return merge_customers(store, tables.cardholders(spark, tables_dir))


def upsert_transactions_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all card transactions into a stored transactions table; the stored table read back."""
    store = PartitionedStore(spark, work_dir(spark, "transactions_store"))
    return merge_transactions(store, tables.card_txns(spark, tables_dir))


def first_arrivals(raw_txns: DataFrame) -> DataFrame:
    """One row per TRANSACTION_ID: the earliest RECEIVED_AT, ties by the other columns ascending."""
    order = ["RECEIVED_AT", "CREDIT_CARD_NO", "CUST_SSN", "BRANCH_CODE", "TRANSACTION_TYPE", "TRANSACTION_VALUE",
             "YEAR", "MONTH", "DAY"]
    cols = raw_txns.columns
    return merge.merge_by_key(None, raw_txns, ["TRANSACTION_ID"], order, cols)


def dedupe_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resent transactions removed: each TRANSACTION_ID once, as it first arrived."""
    return first_arrivals(tables.card_txns(spark, tables_dir))


def merge_customer_versions(store: PartitionedStore, incoming_raw: DataFrame) -> DataFrame:
    """Clean a cardholder batch and keep every version in it: one row per SSN, card and update instant."""
    versions = cleaning.clean_customers(incoming_raw).withColumn("VALID_FROM", parse_instant(F.col("LAST_UPDATED")))
    return merge.merge_into_store(store, versions, ["SSN", "CREDIT_CARD_NO", "VALID_FROM"], customer_order(),
                                  [*CUSTOMER_COLUMNS, "VALID_FROM"], hash_partition("SSN"))


def numbered_versions(versions: DataFrame) -> DataFrame:
    """Stored customer versions in order: when each was valid, and which columns changed with it.

    A version whose update time is missing or unreadable is the oldest. A late
    version finds its place in time, since nothing of the order is stored.
    """
    in_time = Window.partitionBy("SSN", "CREDIT_CARD_NO").orderBy(F.col("VALID_FROM").asc_nulls_first())
    compared = [c for c in CUSTOMER_COLUMNS if c not in ("SSN", "CREDIT_CARD_NO", "LAST_UPDATED")]
    rows = versions.withColumns({
        "VERSION": F.row_number().over(in_time), "VALID_TO": F.lead("VALID_FROM").over(in_time),
        "BEFORE": F.lag(F.struct(*compared)).over(in_time)})
    changed = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"BEFORE.{c}")), F.lit(c)) for c in compared])
    return rows.select(
        *CUSTOMER_COLUMNS, "VERSION", "VALID_FROM", "VALID_TO",
        F.when(F.col("VERSION") > 1, F.array_compact(changed)).otherwise(F.array().cast("array<string>")).alias("CHANGED"))


def customer_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each customer row, with the time it was valid and what changed."""
    store = PartitionedStore(spark, work_dir(spark, "customer_versions"))
    return numbered_versions(merge_customer_versions(store, tables.cardholders(spark, tables_dir)))
