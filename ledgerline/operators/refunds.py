"""Matching refunds to the purchases they reverse.

A refund takes the latest purchase of the same card and value that is still
there. In order of time, with the purchases of a day before its refunds, this
is how brackets match: a purchase opens one, a refund closes the last open one.
So a refund and its purchase are at the same depth, next to each other among
the rows of that depth. Depths come from running sums, without a loop over rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def match_refunds(txns: DataFrame) -> DataFrame:
    """One row per refund, with PURCHASE_ID and PURCHASE_DATE of what it reverses (null if nothing is left).

    ``txns`` has each transaction once. Rows without card or date, and those of no
    value, take no part. Only purchases whose card and value have a refund travel further.
    """
    value = F.col("TRANSACTION_VALUE")
    rows = txns.where(F.col("CUST_CC_NO").isNotNull() & F.col("TXN_DATE").isNotNull() & (value != 0)).select(
        "TRANSACTION_ID", "CUST_CC_NO", "TXN_DATE", "TRANSACTION_VALUE", F.abs(value).alias("AMOUNT"), (value < 0).alias("REFUND"))
    refunds = rows.where("REFUND")
    wanted = refunds.select("CUST_CC_NO", "AMOUNT").distinct()
    events = rows.where(~F.col("REFUND")).join(wanted, ["CUST_CC_NO", "AMOUNT"], "left_semi").unionByName(refunds)
    same = ["CUST_CC_NO", "AMOUNT"]
    order = ["TXN_DATE", "REFUND", "TRANSACTION_ID"]
    upto = Window.partitionBy(*same).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    open_ = events.withColumn("SUM", F.sum(F.when(F.col("REFUND"), -1).otherwise(1)).over(upto))
    # Refunds that found nothing are the new lows below zero; they don't count against later purchases.
    lows = open_.withColumn("LOW", F.least(F.min("SUM").over(upto), F.lit(0)))
    depth = F.col("SUM") - F.col("LOW") + F.col("REFUND").cast("int")
    unmatched = F.col("REFUND") & (F.col("SUM") == F.col("LOW")) & (F.col("SUM") < F.coalesce(F.lag("LOW").over(
        Window.partitionBy(*same).orderBy(*order)), F.lit(0)))
    placed = lows.withColumn("DEPTH", F.when(~unmatched, depth))
    before = Window.partitionBy(*same, "DEPTH").orderBy(*order)
    purchase = F.lag(F.struct("TRANSACTION_ID", "TXN_DATE")).over(before)
    found = placed.withColumn("PURCHASE", F.when(F.col("DEPTH").isNotNull(), purchase))
    return found.where("REFUND").select("TRANSACTION_ID", "CUST_CC_NO", "TXN_DATE", "TRANSACTION_VALUE",
                                        F.col("PURCHASE.TRANSACTION_ID").alias("PURCHASE_ID"), F.col("PURCHASE.TXN_DATE").alias("PURCHASE_DATE"))
