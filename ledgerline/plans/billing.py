"""Billing jobs: the monthly billing run and the single-card statement services.

Every job takes a session and a folder of raw tables and returns a lazy
DataFrame. Single-card services take the card, year and month as keyword
parameters; the defaults name the bank's corporate test account and a month
it is active in, so the services can be smoke-run without arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import utc_midnight_micros
from ..operators import billing, delivery_billing
from ..session import work_dir
from . import inputs

DEFAULT_CARD = "4299000000000017"
DEFAULT_YEAR = 2018
DEFAULT_MONTH = 11


def _card_month_txns(spark: SparkSession, tables_dir: str, card: str, year: int,
                     month: int) -> DataFrame:
    # Card and year conditions on raw columns reach the Parquet scan.
    pre = (F.col("CREDIT_CARD_NO") == F.lit(card)) & (F.col("YEAR") == year)
    return inputs.transactions(spark, tables_dir, raw_filter=pre & (F.col("MONTH") == month))


def monthly_statements_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing run: one statement per card with a holder and active month."""
    return billing.billing_run(inputs.transactions(spark, tables_dir),
                               inputs.customers(spark, tables_dir))


def monthly_statement(spark: SparkSession, tables_dir: str, card: str = DEFAULT_CARD,
                      year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """One card's statement for one month (no row without holder or transactions)."""
    txns = inputs.transactions(spark, tables_dir, raw_filter=(
        (F.col("CREDIT_CARD_NO") == F.lit(card)) & (F.col("YEAR") <= year)))
    return billing.monthly_statement(txns, inputs.customers(spark, tables_dir), card, year, month)


def statement_lines(spark: SparkSession, tables_dir: str, card: str = DEFAULT_CARD,
                    year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """One card's transactions in one month, oldest first, with the holder's names."""
    txns = _card_month_txns(spark, tables_dir, card, year, month)
    return billing.statement_lines(txns, inputs.customers(spark, tables_dir), card, year, month)


def current_charges(spark: SparkSession, tables_dir: str, card: str = DEFAULT_CARD,
                    year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Number and sum of one card's statement lines for one month."""
    return billing.current_charges(statement_lines(spark, tables_dir, card, year, month))


def previous_balance(spark: SparkSession, tables_dir: str, card: str = DEFAULT_CARD,
                     year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Balance a card carries into a month: the sum of everything dated before it."""
    txns = inputs.transactions(spark, tables_dir, raw_filter=(
        (F.col("CREDIT_CARD_NO") == F.lit(card)) & (F.col("YEAR") <= year)))
    return billing.previous_balance(txns, card, year, month)


def statement_lines_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction lines of every statement in the billing run."""
    return billing.statement_lines_all(inputs.transactions(spark, tables_dir),
                                       inputs.customers(spark, tables_dir))


def statement_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every statement of the billing run as one printable text."""
    txns = inputs.transactions(spark, tables_dir)
    customers = inputs.customers(spark, tables_dir)
    return billing.statement_documents(billing.billing_run(txns, customers),
                                       billing.statement_lines_all(txns, customers))


def card_balance_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-by-month running balance of every card, with or without a holder."""
    return billing.card_balance_history(inputs.transactions(spark, tables_dir))


def minimum_payment_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per billing month: statements owing nothing, the floor, or more; total new balance."""
    return billing.minimum_payment_bands(monthly_statements_all(spark, tables_dir))


def statement_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements to bill again: issued and corrected amounts where late transactions changed them."""
    return billing.statement_corrections(inputs.transactions(spark, tables_dir), inputs.customers(spark, tables_dir))


def billing_run_by_delivery(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Bring stored statements up to date, one monthly delivery of transactions after the other.

    ``target`` holds the statements. Deliveries that it already has are not read
    again, so the job can run after each delivery, or once for many. All new ones
    are summed in one pass.
    """
    store = delivery_billing.StatementStore(spark, target or work_dir(spark, "delivered_statements"))
    last = store.last_delivery()
    txns = inputs.transactions(spark, tables_dir)
    if last is not None:
        txns = txns.where(F.col("RECEIVED_AT") >= F.timestamp_micros(utc_midnight_micros(F.add_months(F.lit(last), 1))))
    cards = delivery_billing.named_cards(inputs.customers(spark, tables_dir))
    delivery_billing.bill_deliveries(store, delivery_billing.delivery_totals(txns), cards)
    return delivery_billing.stored_statements(store)
