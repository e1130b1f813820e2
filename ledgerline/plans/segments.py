"""Customer spend segmentation: cards grouped by how their spending splits across categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.kmeans import fixed_point_kmeans
from ..session import settled
from . import inputs

# Spending categories of a card's share vector, in vector order.
CATEGORIES = ["grocery", "gas", "bills", "dining", "travel", "healthcare", "education",
              "entertainment", "retail", "utilities"]
SEGMENTS = 5


def spend_shares(txns: DataFrame) -> DataFrame:
    """Per card: the share of its positive spending in each category (positive total > 0)."""
    cat = F.lower(F.trim(F.col("TRANSACTION_TYPE")))
    positive = txns.where(F.col("CUST_CC_NO").isNotNull() & (F.col("TRANSACTION_VALUE") > 0)
                          & cat.isin(CATEGORIES)).withColumn("CAT", cat)
    sums = positive.groupBy("CUST_CC_NO").pivot("CAT", CATEGORIES).agg(F.sum("TRANSACTION_VALUE"))
    filled = sums.select("CUST_CC_NO", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in CATEGORIES])
    total = sum((F.col(c) for c in CATEGORIES[1:]), F.col(CATEGORIES[0]))
    with_total = filled.withColumn("__total", total).where(F.col("__total") > 0)
    return with_total.select("CUST_CC_NO", *[(F.col(c) / F.col("__total")).cast("double").alias(f"S_{c}")
                                             for c in CATEGORIES])


def customer_spend_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five spend segments of cards (k-means fixed point) with each card's distance to its centre."""
    shares = settled(spend_shares(inputs.transactions(spark, tables_dir)))
    features = [f"S_{c}" for c in CATEGORIES]
    seg = fixed_point_kmeans(shares, features, SEGMENTS)
    return seg.select("CUST_CC_NO", "SEGMENT", "DISTANCE")
