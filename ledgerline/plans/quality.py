"""Data-quality jobs: quarantines of unloadable rows and checks across keys."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import cleaning, quality, refunds
from ..session import work_dir
from ..sources import tables
from . import inputs
from .merges import first_arrivals


def quarantine_bad_transactions(spark: SparkSession, tables_dir: str,
                                target: str | None = None) -> DataFrame:
    """Split raw transactions into clean loadable rows and a quarantine with REASON.

    Both go to one table under ``target``, partitioned by OUTCOME: loadable rows
    as clean transactions ('loaded'), failing ones with their REASON
    ('quarantined'). Returns the quarantine read back.
    """
    checked = quality.transaction_checks(tables.card_txns(spark, tables_dir),
                                         tables.cardholders(spark, tables_dir))
    base = target or work_dir(spark, "transaction_intake")
    outcome = F.when(F.col("REASON").isNull(), "loaded").otherwise("quarantined")
    tagged = cleaning.clean_transactions(checked).withColumn("OUTCOME", outcome)
    tagged.write.mode("errorifexists").partitionBy("OUTCOME").parquet(base)
    stored = spark.read.schema(tagged.schema).parquet(base)
    return stored.where(F.col("OUTCOME") == "quarantined").select("TRANSACTION_ID", "RECEIVED_AT", "REASON")


def quarantine_bad_cardholders(spark: SparkSession, tables_dir: str,
                               target: str | None = None) -> DataFrame:
    """Flag cardholder rows with problems; flagged rows are written to a quarantine table."""
    flagged = quality.cardholder_problems(tables.cardholders(spark, tables_dir)).where(
        F.size("REASONS") > 0)
    path = target or work_dir(spark, "cardholder_quarantine")
    flagged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("SSN", "CREDIT_CARD_NO", "LAST_UPDATED", "REASONS")


def orphan_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose card belongs to no customer (the billing run cannot bill them)."""
    return quality.orphan_transactions(inputs.transactions(spark, tables_dir),
                                       tables.cardholders(spark, tables_dir))


def ssn_card_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose recorded SSN is not that of any holder of the card."""
    return quality.ssn_card_mismatch(inputs.transactions(spark, tables_dir),
                                     tables.cardholders(spark, tables_dir))


def customers_without_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer cards that have never been used."""
    return quality.customers_without_transactions(tables.cardholders(spark, tables_dir),
                                                  tables.card_txns(spark, tables_dir))


def late_arrival_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: rows, rows arriving after the month closed, and the longest delay."""
    return quality.late_arrival_summary(inputs.transactions(spark, tables_dir))


# Review thresholds of the velocity check: more transactions, or more value, on one day.
VELOCITY_MAX_COUNT = 10
VELOCITY_MAX_VALUE = Decimal("1000.00")


def card_daily_velocity(spark: SparkSession, tables_dir: str, max_count: int = VELOCITY_MAX_COUNT,
                        max_value: Decimal = VELOCITY_MAX_VALUE) -> DataFrame:
    """Card days with more than ``max_count`` transactions or more than ``max_value`` in value,
    for fraud review."""
    return quality.card_daily_velocity(inputs.transactions(spark, tables_dir), max_count, max_value)


def unusual_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases over five times the card's mean purchase of the 90 days before, where it had ten or more.

    Purchases are summed per card and day first, so the running history of a
    card is a window over its days, however many purchases they hold.
    """
    bought = cleaning.clean_transactions(first_arrivals(tables.card_txns(spark, tables_dir))).where(
        F.col("CUST_CC_NO").isNotNull() & F.col("TXN_DATE").isNotNull() & (F.col("TRANSACTION_VALUE") > 0))
    daily = bought.groupBy("CUST_CC_NO", "TXN_DATE").agg(F.count(F.lit(1)).alias("N"), F.sum("TRANSACTION_VALUE").alias("S"))
    before = Window.partitionBy("CUST_CC_NO").orderBy(F.unix_date("TXN_DATE")).rangeBetween(-90, -1)
    history = daily.select("CUST_CC_NO", "TXN_DATE", F.sum("N").over(before).alias("HISTORY_COUNT"),
                           F.sum("S").over(before).alias("HISTORY_TOTAL")).where(F.col("HISTORY_COUNT") >= 10)
    # Multiplied instead of divided, so that nothing is rounded.
    above = F.col("TRANSACTION_VALUE") * F.col("HISTORY_COUNT").cast("decimal(12,0)") > F.col("HISTORY_TOTAL") * 5
    return bought.join(history, ["CUST_CC_NO", "TXN_DATE"]).where(above).select(
        "TRANSACTION_ID", "CUST_CC_NO", "TXN_DATE", "TRANSACTION_VALUE", "HISTORY_COUNT",
        F.col("HISTORY_TOTAL").cast("decimal(18,2)").alias("HISTORY_TOTAL"))


def match_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every refund with the purchase it reverses; refunds without one are worth a look."""
    return refunds.match_refunds(cleaning.clean_transactions(first_arrivals(tables.card_txns(spark, tables_dir))))
