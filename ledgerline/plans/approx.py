"""Approximate aggregates: distinct counts, quantiles and heavy hitters from mergeable sketches.

Each aggregate keeps a small sketch per task (HyperLogLog++ for distinct
counts, a Greenwald-Khanna summary for quantiles, a frequent-items summary
for heavy cards) and merges the sketches, so a huge group costs a sketch,
not a shuffle of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import tables
from . import inputs

DISTINCT_RSD = 0.01  # relative standard deviation of the distinct-count sketch
QUANTILE_ACCURACY = 10_000  # rank error at most N / accuracy
#: No more cards than this can each have 0.9% of all rows; items that the sketch keeps.
HEAVY_MOST, TRACKED = 112, 20_000
HEAVY_SHARE = 0.01  # a heavy card carries at least this share of all rows


def approx_distinct_cards_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct active cards per month."""
    txns = inputs.transactions(spark, tables_dir).where(
        F.col("TXN_MONTH").isNotNull() & F.col("CUST_CC_NO").isNotNull())
    return txns.groupBy("TXN_MONTH").agg(
        F.approx_count_distinct("CUST_CC_NO", DISTINCT_RSD).cast("double").alias("APPROX_CARDS"))


def approx_distinct_customers_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct people (SSNs) per state of residence."""
    return tables.cardholders(spark, tables_dir).groupBy("CUST_STATE").agg(
        F.approx_count_distinct("SSN", DISTINCT_RSD).cast("double").alias("APPROX_PEOPLE"))


def approx_spend_quantiles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile transaction values per type."""
    valued = tables.card_txns(spark, tables_dir).where(F.col("TRANSACTION_VALUE").isNotNull())
    q = F.percentile_approx("TRANSACTION_VALUE", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = valued.groupBy("TRANSACTION_TYPE").agg(F.count(F.lit(1)).alias("N"), q.alias("Q"))
    return agg.select("TRANSACTION_TYPE", "N",
                      *[F.col("Q")[i].cast("decimal(18,2)").alias(name)
                        for i, name in enumerate(["P50", "P90", "P99"])])


def approx_heavy_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards carrying at least 1% of all transaction rows, with their approximate row counts.

    A frequent-items sketch and the row count come from one pass. With TRACKED
    items the sketch's counts are off by less than 0.05% of all rows, so a
    threshold a little under 1% loses no card.
    """
    sketch = F.expr(f"approx_top_k(CREDIT_CARD_NO, {HEAVY_MOST}, {TRACKED}) FILTER (WHERE CREDIT_CARD_NO IS NOT NULL)")
    found = tables.card_txns(spark, tables_dir).agg(F.count(F.lit(1)).alias("N"), sketch.alias("TOP"))
    cards = found.select("N", F.inline("TOP")).where(F.col("count") >= F.col("N") * HEAVY_SHARE * 0.95)
    return cards.select(F.col("item").alias("CREDIT_CARD_NO"), F.col("count").alias("APPROX_COUNT"))
