"""The billing run: statements, statement lines and balances for every card.

Plan shape of :func:`billing_run`: a partial aggregate per card and month
(map-side combined, so a card with a large share of all rows ships one small
row per month and task), a running sum over each card's few monthly rows,
and a join with one holder row per card. The card's monthly rows are few
(one per active month), so the window never holds a large group.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates, money, text
from ..functions.lines import statement_line
from ..schemas import STATEMENT_COLUMNS
from .holders import card_holders

ZERO_AMOUNT = Decimal("0.00")


def _zero() -> F.Column:
    return F.lit(ZERO_AMOUNT)


def billable(txns: DataFrame) -> DataFrame:
    """Transactions a statement can hold: a card and a real calendar date."""
    return txns.where(F.col("CUST_CC_NO").isNotNull() & F.col("TXN_DATE").isNotNull())


def monthly_totals(txns: DataFrame) -> DataFrame:
    """Per card and TXN_MONTH: value sum (null when all values are null) and row count."""
    return (billable(txns)
            .groupBy("CUST_CC_NO", "TXN_MONTH")
            .agg(F.sum("TRANSACTION_VALUE").alias("MONTH_SUM"),
                 F.count(F.lit(1)).alias("LINE_COUNT")))


def month_first_day(txn_month) -> F.Column:
    return F.make_date((txn_month / 100).cast("int"), (txn_month % 100).cast("int"), F.lit(1))


def billing_run(txns: DataFrame, customers: DataFrame, cards: DataFrame | None = None) -> DataFrame:
    """One statement per card with a holder and month with a dated transaction.

    ``cards`` (a column CARD) limits the run to some cards. They are kept after
    the monthly totals: a card with very many transactions is then a few rows.
    """
    monthly = monthly_totals(txns)
    if cards is not None:
        monthly = monthly.join(cards, monthly.CUST_CC_NO == cards.CARD, "left_semi")
    holders = card_holders(customers).select(
        "CREDIT_CARD_NO", text.full_name(F.col("FIRST_NAME"), F.col("LAST_NAME")).alias("CUSTOMER_NAME"))
    joined = monthly.join(holders, monthly.CUST_CC_NO == holders.CREDIT_CARD_NO, "inner")
    before = Window.partitionBy("CUST_CC_NO").orderBy("TXN_MONTH").rowsBetween(
        Window.unboundedPreceding, -1)
    prev = F.coalesce(F.sum("MONTH_SUM").over(before), _zero())
    charges = F.coalesce(F.col("MONTH_SUM"), _zero())
    start = month_first_day(F.col("TXN_MONTH"))
    stmt = joined.select(
        "CUST_CC_NO", "CUSTOMER_NAME",
        start.alias("PERIOD_START"),
        F.last_day(start).alias("PERIOD_END"),
        money.money(prev).alias("PREVIOUS_BALANCE"),
        money.money(charges).alias("CURRENT_CHARGES"),
    )
    new_balance = money.money(F.col("PREVIOUS_BALANCE") + F.col("CURRENT_CHARGES"))
    return (stmt.withColumn("NEW_BALANCE", new_balance)
            .withColumn("MIN_PAYMENT", money.minimum_payment(F.col("NEW_BALANCE")))
            .withColumn("DUE_DATE", dates.due_date(F.col("PERIOD_END")))
            .select(*STATEMENT_COLUMNS))


#: Statements of a month are issued at the start of this day of the next month (UTC).
ISSUE_DAY = 8


def _month_number(date_or_month) -> F.Column:
    return F.year(date_or_month) * 12 + F.month(date_or_month)


def statement_corrections(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """Statements that differ from what was issued, because transactions arrived after that.

    A row counts for the statements issued after it arrived. It belongs to the
    charges of its own month's statement, and to the previous balance from the
    next month on or from its arrival, whichever is later. So sums per card,
    month and arrival are enough to rebuild every issued version.
    """
    month = _month_number("TXN_DATE")
    seen = _month_number(F.date_sub(dates.utc_date(F.col("RECEIVED_AT")), ISSUE_DAY - 1))
    parts = (billable(txns).where(F.col("RECEIVED_AT").isNotNull())
             .groupBy("CUST_CC_NO", month.alias("M"), F.greatest(month, seen).alias("SEEN"))
             .agg(F.sum("TRANSACTION_VALUE").alias("S")))
    charges = parts.where(F.col("SEEN") == F.col("M")).select("CUST_CC_NO", "M", F.coalesce("S", _zero()).alias("ISSUED_CHARGES"))
    carried = parts.select("CUST_CC_NO", F.greatest(F.col("M") + 1, "SEEN").alias("M"), "S", F.lit(None).cast("date").alias("PERIOD_START"))
    run = billing_run(txns, customers).withColumn("M", _month_number("PERIOD_START"))
    marks = run.select("CUST_CC_NO", "M", F.lit(None).cast("decimal(28,2)").alias("S"), "PERIOD_START")
    upto = Window.partitionBy("CUST_CC_NO").orderBy("M").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    balances = (carried.unionByName(marks).withColumn("BALANCE", F.coalesce(F.sum("S").over(upto), _zero()))
                .where(F.col("PERIOD_START").isNotNull()).select("CUST_CC_NO", "M", "BALANCE"))
    both = run.join(balances, ["CUST_CC_NO", "M"]).join(charges, ["CUST_CC_NO", "M"], "left")
    issued = F.col("ISSUED_CHARGES").isNotNull()
    both = both.withColumns({"ISSUED_CHARGES": money.money(F.col("ISSUED_CHARGES")),
                             "ISSUED_PREVIOUS_BALANCE": F.when(issued, money.money(F.col("BALANCE")))})
    due = money.minimum_payment(money.money(F.col("ISSUED_PREVIOUS_BALANCE") + F.col("ISSUED_CHARGES")))
    same = (F.col("ISSUED_PREVIOUS_BALANCE") == F.col("PREVIOUS_BALANCE")) & (F.col("ISSUED_CHARGES") == F.col("CURRENT_CHARGES"))
    return both.where(~F.coalesce(same, F.lit(False))).select(
        "CUST_CC_NO", "PERIOD_START", "ISSUED_PREVIOUS_BALANCE", "ISSUED_CHARGES",
        F.when(F.col("ISSUED_CHARGES").isNotNull(), due).alias("ISSUED_MIN_PAYMENT"),
        "PREVIOUS_BALANCE", "CURRENT_CHARGES", "MIN_PAYMENT")


def in_month(txns: DataFrame, year: int, month: int) -> DataFrame:
    """Rows whose TXN_DATE lies in the calendar month (a plain range on the date)."""
    first = dates.month_start(year, month)
    nxt = dates.next_month_start(year, month)
    return txns.where((F.col("TXN_DATE") >= F.lit(first)) & (F.col("TXN_DATE") < F.lit(nxt)))


def statement_lines(txns: DataFrame, customers: DataFrame, card: str, year: int,
                    month: int) -> DataFrame:
    """One card's lines for one month, oldest first, with the holder's names."""
    holder = card_holders(customers.where(F.col("CREDIT_CARD_NO") == F.lit(card)))
    lines = in_month(txns.where(F.col("CUST_CC_NO") == F.lit(card)), year, month)
    # The holder side is at most one row (one card), so broadcasting it is bounded.
    joined = lines.join(F.broadcast(holder.select("CREDIT_CARD_NO", "FIRST_NAME", "LAST_NAME")),
                        lines.CUST_CC_NO == holder.CREDIT_CARD_NO, "inner")
    return (joined.select("TRANSACTION_ID", "TIMEID", "TRANSACTION_TYPE", "TRANSACTION_VALUE",
                          "BRANCH_CODE", "FIRST_NAME", "LAST_NAME")
            .orderBy("TIMEID", "TRANSACTION_ID"))


def current_charges(lines: DataFrame) -> DataFrame:
    """Number and sum of statement lines; exactly one row (0 and 0.00 when empty)."""
    return lines.agg(F.count(F.lit(1)).alias("LINE_COUNT"),
                     money.money_sum(F.col("TRANSACTION_VALUE")).alias("CURRENT_CHARGES"))


def previous_balance(txns: DataFrame, card: str, year: int, month: int) -> DataFrame:
    """Sum of a card's values dated before the month; one row, 0.00 when none."""
    first = dates.month_start(year, month)
    rows = txns.where((F.col("CUST_CC_NO") == F.lit(card)) & (F.col("TXN_DATE") < F.lit(first)))
    return rows.agg(money.money_sum(F.col("TRANSACTION_VALUE")).alias("PREVIOUS_BALANCE"))


def monthly_statement(txns: DataFrame, customers: DataFrame, card: str, year: int,
                      month: int) -> DataFrame:
    """One card's statement for one month, or no row.

    The card filter comes before the running balance and the month filter
    after it; filtering the month first would lose the previous balance.
    """
    run = billing_run(txns.where(F.col("CUST_CC_NO") == F.lit(card)),
                      customers.where(F.col("CREDIT_CARD_NO") == F.lit(card)))
    return run.where(F.col("PERIOD_START") == F.lit(dt.date(year, month, 1)))


def statement_lines_all(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines of every statement of the billing run, each once.

    A statement exists exactly for a card with a holder and a month with a
    dated transaction, so the lines are the dated rows of cards that have a
    customer row: a semi join with the distinct card numbers.
    """
    cards = customers.where(F.col("CREDIT_CARD_NO").isNotNull()).select("CREDIT_CARD_NO").distinct()
    lines = billable(txns).join(cards, F.col("CUST_CC_NO") == cards.CREDIT_CARD_NO, "left_semi")
    return lines.select(
        "CUST_CC_NO", dates.period_start(F.col("TXN_DATE")).alias("PERIOD_START"),
        "TRANSACTION_ID", "TIMEID", "TRANSACTION_TYPE", "TRANSACTION_VALUE", "BRANCH_CODE")


def card_balance_history(txns: DataFrame) -> DataFrame:
    """Per card and month: the month's total and the running balance through it."""
    monthly = monthly_totals(txns)
    upto = Window.partitionBy("CUST_CC_NO").orderBy("TXN_MONTH").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "CUST_CC_NO", "TXN_MONTH",
        money.money(F.coalesce(F.col("MONTH_SUM"), _zero())).alias("MONTH_TOTAL"),
        money.money(F.coalesce(F.sum("MONTH_SUM").over(upto), _zero())).alias("RUNNING_BALANCE"))


def minimum_payment_bands(statements: DataFrame) -> DataFrame:
    """Per billing month: statement count by minimum-payment band and total new balance."""
    mp = F.col("MIN_PAYMENT")
    floor = F.lit(money.MIN_PAYMENT_FLOOR)
    return statements.groupBy("PERIOD_START").agg(
        F.count(F.lit(1)).alias("STATEMENTS"),
        F.count_if(mp == _zero()).alias("ZERO_DUE"),
        F.count_if(mp == floor).alias("FLOOR_DUE"),
        F.count_if(mp > floor).alias("ABOVE_FLOOR"),
        money.money_sum(F.col("NEW_BALANCE")).alias("TOTAL_NEW_BALANCE"))


def _dollars(c) -> F.Column:
    return F.concat(F.lit("$"), c.cast("string"))


def _header() -> F.Column:
    """The lines above a statement's transactions."""
    return F.array(
        F.concat(F.lit("Statement for "), F.date_format("PERIOD_START", "MMMM yyyy")),
        F.concat_ws(", card ", "CUSTOMER_NAME", "CUST_CC_NO"),
        F.concat(F.lit("Please pay at least "), _dollars(F.col("MIN_PAYMENT")), F.lit(" by "), dates.us_date(F.col("DUE_DATE"))),
        F.lit(""),
        F.concat(F.lit("Carried over on "), dates.us_date(F.col("PERIOD_START")), F.lit(": "), _dollars(F.col("PREVIOUS_BALANCE"))))


def _in_order(parts: str, *fields: str) -> F.Column:
    """The last of ``fields`` of all rows as one text, ordered by the others."""
    return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(*fields))), lambda x: x[fields[-1]]), "\n").alias(parts)


def statement_documents(statements: DataFrame, lines: DataFrame) -> DataFrame:
    """Every statement as one printable text: CUST_CC_NO, PERIOD_START, DOCUMENT.

    A document says whose statement it is and what is due, lists the
    transactions by day and id, and ends with the new balance. The lines of all
    statements are dealt to tasks in reading order. Each task joins what it has of
    a statement to one text, and only these texts meet, so a statement with very
    many lines is put together from many tasks' parts.
    """
    keys = ["CUST_CC_NO", "PERIOD_START"]
    line = statement_line(dates.iso_date(F.try_to_date(F.col("TIMEID"), "yyyyMMdd")),
                          F.col("TRANSACTION_TYPE"), F.col("TRANSACTION_VALUE"), F.col("BRANCH_CODE"))
    dealt = (lines.select(*keys, "TIMEID", "TRANSACTION_ID", line.alias("LINE"))
             .repartitionByRange(*keys, "TIMEID", "TRANSACTION_ID").withColumn("TASK", F.spark_partition_id()))
    parts = dealt.groupBy(*keys, "TASK").agg(_in_order("PART", "TIMEID", "TRANSACTION_ID", "LINE"))
    bodies = parts.groupBy(*keys).agg(_in_order("BODY", "TASK", "PART"))
    total = F.concat(F.lit("Balance on "), dates.us_date(F.col("PERIOD_END")), F.lit(": "), _dollars(F.col("NEW_BALANCE")),
                     F.lit(", of which this month: "), _dollars(F.col("CURRENT_CHARGES")))
    return statements.join(bodies, keys, "left").select(
        *keys, F.concat_ws("\n", _header(), "BODY", total).alias("DOCUMENT"))


def write_statement_documents(documents: DataFrame, path: str) -> None:
    """Write statements as text files, one folder per billing month; cards in order, each followed by an empty line.

    ``path`` must not exist yet.
    """
    ordered = documents.repartitionByRange("PERIOD_START", "CUST_CC_NO").sortWithinPartitions("PERIOD_START", "CUST_CC_NO")
    ordered.select("PERIOD_START", F.concat("DOCUMENT", F.lit("\n"))).write.mode("errorifexists").partitionBy("PERIOD_START").text(path)
