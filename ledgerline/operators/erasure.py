"""Erasing people from customers and transactions, with all totals kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .spreading import heavy_keys, spread_join


def erase_people(customers: DataFrame, txns: DataFrame, people: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables without what identifies ``people`` (SSN).

    Their customer rows go. Transactions stay, without their SSN, and without the
    card number where no remaining customer has that card. People who are no customers
    only lose their SSN in transactions. Erasing again changes nothing.
    """
    asked = people.where(F.col("SSN").isNotNull()).select("SSN").distinct()
    kept = customers.join(asked, "SSN", "left_anti")
    cards = customers.join(asked, "SSN", "left_semi").select(F.col("CREDIT_CARD_NO").alias("CUST_CC_NO")).where("CUST_CC_NO is not null").distinct()
    erased = cards.join(kept.select(F.col("CREDIT_CARD_NO").alias("CUST_CC_NO")), "CUST_CC_NO", "left_anti")
    cleared = txns
    for key, gone in (("CUST_SSN", asked.withColumnRenamed("SSN", "CUST_SSN")), ("CUST_CC_NO", erased)):
        marked = spread_join(cleared, gone.withColumn("GONE", F.lit(True)), key, heavy_keys(txns, key), F.col("TRANSACTION_ID"), "left")
        cleared = marked.withColumn(key, F.when(F.col("GONE").isNull(), F.col(key))).select(*txns.columns)
    return kept.select(*customers.columns), cleared
