"""Statements kept current as transactions are delivered.

Each delivery stores only what it changes: the statements that are new or have
other amounts than before. Readers take the newest version of each. Beside them
stands one short row per card with its balance after the last billed month, so a
card's next statement needs none of its earlier ones. Only where a delivery has
late rows, for months already billed, are the card's statements from that month
on read and billed again.

A delivery counts once its statements, which are written last, are complete. One
that is repeated after a stop thus counts once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import dates, money, text
from ..schemas import STATEMENT_COLUMNS
from ..session import work_dir
from ..sources.versioned import attempt_path, is_committed, list_dirs
from .billing import billable, month_first_day
from .holders import card_holders
from .picking import pick_one

HISTORY = ["FIRST_BILLED", "LAST_CHANGED", "REVISIONS"]
STORED = ("CUST_CC_NO string, TXN_MONTH int, CUSTOMER_NAME string, PREVIOUS_BALANCE decimal(18,2), CURRENT_CHARGES decimal(18,2), "
          "FIRST_BILLED date, LAST_CHANGED date, REVISIONS int")
#: A card's last billed month and balance after it. For the cards of the last delivery also the
#: earliest month it has, the balance before the delivery, and whether that month's statements were out.
CARDS = "CUST_CC_NO string, LAST_MONTH int, BALANCE decimal(18,2), FROM_MONTH int, BALANCE_BEFORE decimal(18,2), IS_LATE boolean, DELIVERY date"
TOTALS = "CUST_CC_NO string, TXN_MONTH int, CUSTOMER_NAME string, MONTH_SUM decimal(18,2)"
#: Up to this many cards with late rows are sent to all tasks that read statements; more are joined by a shuffle.
LATE_CARDS_SENT = 1_000_000


def delivery_totals(txns: DataFrame) -> DataFrame:
    """Value sum per card, month and delivery (the first day of the UTC month in which rows arrived), for many deliveries at once."""
    arrived = dates.utc_date(F.col("RECEIVED_AT"))
    return billable(txns).where(F.col("RECEIVED_AT").isNotNull()).groupBy(
        F.trunc(arrived, "month").alias("DELIVERY"), "CUST_CC_NO", "TXN_MONTH").agg(F.sum("TRANSACTION_VALUE").alias("MONTH_SUM"))


def named_cards(customers: DataFrame) -> DataFrame:
    """CUST_CC_NO and CUSTOMER_NAME of every card with a holder."""
    return card_holders(customers).select(F.col("CREDIT_CARD_NO").alias("CUST_CC_NO"),
                                          text.full_name(F.col("FIRST_NAME"), F.col("LAST_NAME")).alias("CUSTOMER_NAME"))


class StatementStore:
    """The statements under ``path``: one folder per delivery, with its changed statements and the balances of all cards."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def deliveries(self) -> list[str]:
        """The folders of complete deliveries, oldest first."""
        return [f"{self.path}/{run}" for run in list_dirs(self.spark, self.path)
                if is_committed(self.spark, f"{self.path}/{run}/statements")]

    def versions(self) -> DataFrame:
        """Every version of every statement."""
        found = [f"{run}/statements" for run in self.deliveries()]
        return self.spark.read.schema(STORED).parquet(*found) if found else self.spark.createDataFrame([], STORED)

    def cards(self) -> DataFrame:
        """The balance of each card after the last delivery."""
        found = self.deliveries()
        return self.spark.read.schema(CARDS).parquet(f"{found[-1]}/cards") if found else self.spark.createDataFrame([], CARDS)

    def last_delivery(self) -> dt.date | None:
        return self.cards().agg(F.max("DELIVERY")).first()[0]


def newest(versions: DataFrame) -> DataFrame:
    """The newest version of each statement."""
    return pick_one(versions, ["CUST_CC_NO", "TXN_MONTH"], [-F.col("REVISIONS")])


def bill_deliveries(store: StatementStore, totals: DataFrame, cards: DataFrame) -> None:
    """Bill deliveries (their ``delivery_totals``) in time order. Those up to the store's last one are left out.

    ``cards`` are the ``named_cards``. The totals are stored by delivery first, so that each is read alone.
    """
    last = store.last_delivery()
    if last is not None:
        totals = totals.where(F.col("DELIVERY") > last)
    folder = work_dir(store.spark, "delivery_totals")
    totals.join(cards, "CUST_CC_NO").select(
        "DELIVERY", "CUST_CC_NO", "TXN_MONTH", "CUSTOMER_NAME", money.money(F.coalesce("MONTH_SUM", F.lit(0))).alias("MONTH_SUM"),
    ).write.partitionBy("DELIVERY").parquet(folder)
    for name in list_dirs(store.spark, folder):
        if name.startswith("DELIVERY="):
            bill_delivery(store, store.spark.read.schema(TOTALS).parquet(f"{folder}/{name}"), dt.date.fromisoformat(name[9:]))


def _updated_cards(before: DataFrame, totals: DataFrame, delivery: dt.date) -> DataFrame:
    """The balance of each card after a delivery."""
    rows = before.select("CUST_CC_NO", "LAST_MONTH", "BALANCE").unionByName(
        totals.select("CUST_CC_NO", "TXN_MONTH", "MONTH_SUM"), allowMissingColumns=True)
    both = rows.groupBy("CUST_CC_NO").agg(
        F.max("LAST_MONTH").alias("BILLED"), F.coalesce(F.sum("BALANCE"), F.lit(0)).alias("OLD"), F.min("TXN_MONTH").alias("FROM_MONTH"),
        F.max("TXN_MONTH").alias("TO_MONTH"), F.coalesce(F.sum("MONTH_SUM"), F.lit(0)).alias("ADDED"))
    touched = F.col("FROM_MONTH").isNotNull()
    return both.select(
        "CUST_CC_NO", F.greatest("BILLED", "TO_MONTH").alias("LAST_MONTH"), money.money(F.col("OLD") + F.col("ADDED")).alias("BALANCE"),
        "FROM_MONTH", F.when(touched, money.money(F.col("OLD"))).alias("BALANCE_BEFORE"),
        F.coalesce(F.col("FROM_MONTH") <= F.col("BILLED"), F.lit(False)).alias("IS_LATE"), F.lit(delivery).alias("DELIVERY"))


def _billed_again(store: StatementStore, cards: DataFrame) -> DataFrame:
    """The stored statements that late rows may change: those of their cards, from their month on."""
    late = cards.where("IS_LATE").select("CUST_CC_NO", "FROM_MONTH")
    n, first = late.agg(F.count(F.lit(1)), F.min("FROM_MONTH")).first()
    if not n:
        return store.spark.createDataFrame([], STORED)
    versions = store.versions().where(F.col("TXN_MONTH") >= first)
    found = versions.join(F.broadcast(late) if n <= LATE_CARDS_SENT else late, "CUST_CC_NO")
    return newest(found.where(F.col("TXN_MONTH") >= F.col("FROM_MONTH")).drop("FROM_MONTH"))


def bill_delivery(store: StatementStore, totals: DataFrame, delivery: dt.date) -> None:
    """Bill the cards of one delivery.

    ``totals`` has CUST_CC_NO, TXN_MONTH, CUSTOMER_NAME and MONTH_SUM of the delivery, one row for each card and month.
    """
    spark, run = store.spark, attempt_path(store.path)
    _updated_cards(store.cards(), totals, delivery).write.parquet(f"{run}/cards")
    cards = spark.read.schema(CARDS).parquet(f"{run}/cards").where(F.col("FROM_MONTH").isNotNull())
    before = _billed_again(store, cards)
    monthly = totals.join(before.drop("CUSTOMER_NAME"), ["CUST_CC_NO", "TXN_MONTH"], "left").unionByName(
        before.join(totals, ["CUST_CC_NO", "TXN_MONTH"], "left_anti"), allowMissingColumns=True)
    zero = F.lit(0).cast("decimal(18,2)")
    old, added = F.coalesce("CURRENT_CHARGES", zero), F.coalesce("MONTH_SUM", zero)
    card = Window.partitionBy("CUST_CC_NO")
    earlier = card.orderBy("TXN_MONTH").rowsBetween(Window.unboundedPreceding, -1)
    # What the card owed before the first of these months, and what the months between add to it.
    opening = F.col("BALANCE_BEFORE") - F.sum(old).over(card)
    billed = monthly.join(cards.select("CUST_CC_NO", "BALANCE_BEFORE"), "CUST_CC_NO").withColumns({
        "NEW_PREVIOUS": money.money(opening + F.coalesce(F.sum(old + added).over(earlier), zero)), "NEW_CHARGES": money.money(old + added)})
    first, day = F.col("FIRST_BILLED").isNull(), F.lit(delivery)
    changed = first | (F.col("NEW_PREVIOUS") != F.col("PREVIOUS_BALANCE")) | (F.col("NEW_CHARGES") != F.col("CURRENT_CHARGES"))
    billed.where(changed).select(
        "CUST_CC_NO", "TXN_MONTH", "CUSTOMER_NAME", F.col("NEW_PREVIOUS").alias("PREVIOUS_BALANCE"), F.col("NEW_CHARGES").alias("CURRENT_CHARGES"),
        F.coalesce("FIRST_BILLED", day).alias("FIRST_BILLED"), day.alias("LAST_CHANGED"), F.coalesce(F.col("REVISIONS") + 1, F.lit(0)).alias("REVISIONS"),
    ).sortWithinPartitions("TXN_MONTH").write.parquet(f"{run}/statements")


def stored_statements(store: StatementStore) -> DataFrame:
    """All statements as the last delivery left them, with FIRST_BILLED, LAST_CHANGED and REVISIONS."""
    start = month_first_day(F.col("TXN_MONTH"))
    full = newest(store.versions()).withColumns({
        "PERIOD_START": start, "PERIOD_END": F.last_day(start), "NEW_BALANCE": money.money(F.col("PREVIOUS_BALANCE") + F.col("CURRENT_CHARGES"))})
    return full.withColumns({"MIN_PAYMENT": money.minimum_payment(F.col("NEW_BALANCE")), "DUE_DATE": dates.due_date(F.col("PERIOD_END"))}
                            ).select(*STATEMENT_COLUMNS, *HISTORY)
