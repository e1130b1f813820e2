"""Data-quality checks: quarantines, orphans, key disagreements and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import dates, text


def known_cards(cardholders: DataFrame) -> DataFrame:
    """Distinct non-null card numbers of the customer table (column KNOWN_CARD)."""
    return (cardholders.where(F.col("CREDIT_CARD_NO").isNotNull())
            .select(F.col("CREDIT_CARD_NO").alias("KNOWN_CARD")).distinct())


def transaction_checks(raw_txns: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Raw transactions with REASON, the first failing check, or null when loadable.

    Checks in order: no_card, bad_date (missing part or no such calendar day),
    no_value, unknown_card (no customer row has the card).
    """
    cards = known_cards(cardholders).withColumn("IS_KNOWN", F.lit(True))
    joined = raw_txns.join(cards, raw_txns.CREDIT_CARD_NO == cards.KNOWN_CARD, "left")
    day = dates.calendar_date(F.col("YEAR"), F.col("MONTH"), F.col("DAY"))
    reason = (F.when(F.col("CREDIT_CARD_NO").isNull(), "no_card")
              .when(day.isNull(), "bad_date")
              .when(F.col("TRANSACTION_VALUE").isNull(), "no_value")
              .when(F.col("IS_KNOWN").isNull(), "unknown_card"))
    return joined.withColumn("REASON", reason).drop("KNOWN_CARD", "IS_KNOWN")


def _blank(name: str) -> F.Column:
    return F.col(name).isNull() | (F.trim(F.col(name)) == "")


def cardholder_problems(raw_customers: DataFrame) -> DataFrame:
    """Raw cardholder rows with REASONS, every problem found in alphabetical order."""
    problems = F.array_compact(F.array(
        F.when(text.customer_phone(F.col("CUST_PHONE")) == "INVALID", F.lit("bad_phone")),
        F.when(~F.coalesce(F.col("CUST_ZIP").rlike(r"^[0-9]{5}\z"), F.lit(False)), F.lit("bad_zip")),
        F.when(F.col("CREDIT_CARD_NO").isNull(), F.lit("no_card")),
        F.when(_blank("FIRST_NAME") | _blank("LAST_NAME"), F.lit("no_name")),
    ))
    return raw_customers.withColumn("REASONS", problems)


def orphan_transactions(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """Transactions whose card is null or belongs to no customer row."""
    orphans = txns.join(known_cards(customers), txns.CUST_CC_NO == F.col("KNOWN_CARD"), "left_anti")
    return orphans.select("TRANSACTION_ID", "CUST_CC_NO", "CUST_SSN", "TRANSACTION_VALUE", "TXN_DATE")


def ssn_card_mismatch(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """Transactions on a known card whose recorded SSN is none of the card's holders."""
    holders = (customers.where(F.col("CREDIT_CARD_NO").isNotNull())
               .groupBy(F.col("CREDIT_CARD_NO").alias("CARD"))
               .agg(F.sort_array(F.collect_set("SSN")).alias("HOLDER_SSNS")))
    joined = txns.join(holders, txns.CUST_CC_NO == holders.CARD, "inner")
    mismatch = F.col("CUST_SSN").isNull() | ~F.array_contains("HOLDER_SSNS", F.col("CUST_SSN"))
    return joined.where(mismatch).select("TRANSACTION_ID", "CUST_CC_NO", "CUST_SSN", "HOLDER_SSNS")


def customers_without_transactions(cardholders: DataFrame, raw_txns: DataFrame) -> DataFrame:
    """Distinct (SSN, card) pairs whose card never appears on a transaction."""
    pairs = cardholders.where(F.col("CREDIT_CARD_NO").isNotNull()).select(
        "SSN", "CREDIT_CARD_NO").distinct()
    used = raw_txns.where(F.col("CREDIT_CARD_NO").isNotNull()).select(
        F.col("CREDIT_CARD_NO").alias("USED_CARD")).distinct()
    return pairs.join(used, pairs.CREDIT_CARD_NO == used.USED_CARD, "left_anti")


def late_arrival_summary(txns: DataFrame) -> DataFrame:
    """Per month: rows, rows received on or after the 8th of the next month (UTC), longest delay."""
    dated = txns.where(F.col("TXN_DATE").isNotNull())
    close = dates.month_close_micros(F.trunc("TXN_DATE", "month"), 7)
    late = dates.utc_micros(F.col("RECEIVED_AT")) >= close
    delay = F.datediff(dates.utc_date(F.col("RECEIVED_AT")), F.col("TXN_DATE"))
    return dated.groupBy("TXN_MONTH").agg(
        F.count(F.lit(1)).alias("ROW_COUNT"),
        F.count_if(late).alias("LATE_COUNT"),
        F.max(delay).cast("int").alias("MAX_DELAY_DAYS"))


def card_daily_velocity(txns: DataFrame, max_count: int, max_value) -> DataFrame:
    """Card days whose transaction count exceeds ``max_count`` or whose value exceeds ``max_value``.

    One partial aggregate per card and day (combined map-side, so a card with
    a large share of all rows ships one row per day and task).
    """
    daily = (txns.where(F.col("CUST_CC_NO").isNotNull() & F.col("TXN_DATE").isNotNull())
             .groupBy("CUST_CC_NO", "TXN_DATE")
             .agg(F.count(F.lit(1)).alias("TXN_COUNT"),
                  F.coalesce(F.sum("TRANSACTION_VALUE"), F.lit(0)).cast("decimal(18,2)")
                  .alias("TOTAL_VALUE")))
    return daily.where((F.col("TXN_COUNT") > max_count) | (F.col("TOTAL_VALUE") > F.lit(max_value)))
