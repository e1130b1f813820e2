"""Cleaned inputs read from a folder of raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning
from ..sources import tables


def customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """clean_customers over the folder's cardholders table."""
    return cleaning.clean_customers(tables.cardholders(spark, tables_dir))


def transactions(spark: SparkSession, tables_dir: str,
                 raw_filter: Column | None = None) -> DataFrame:
    """clean_transactions over the folder's card_txns table.

    ``raw_filter`` is applied to the raw columns before cleaning, so that a
    condition on CREDIT_CARD_NO, YEAR or MONTH reaches the Parquet scan as a
    pushed filter (a condition on the derived TXN_DATE cannot).
    """
    raw = tables.card_txns(spark, tables_dir)
    if raw_filter is not None:
        raw = raw.where(raw_filter)
    return cleaning.clean_transactions(raw)


def month_range(start: dt.date, end: dt.date) -> Column:
    """Raw-column pre-filter keeping the months that days from ``start`` to ``end`` fall into."""
    year, month = F.col("YEAR"), F.col("MONTH")
    return (((year > start.year) | (year == start.year) & (month >= start.month))
            & ((year < end.year) | (year == end.year) & (month <= end.month)))


def branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """clean_branches over the folder's bank_branches table."""
    return cleaning.clean_branches(tables.bank_branches(spark, tables_dir))
