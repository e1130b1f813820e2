"""Forecasts of monthly counts from the past two years.

A single branch has too few transactions to show a season, but the bank as a
whole has a clear one. So a branch is expected to have its share of the last two
years, of as many transactions as the bank had in the same month a year earlier.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTHS = 24


def forecast_counts(monthly: DataFrame, names: DataFrame, key: str, start: dt.date, ahead: int = 3) -> DataFrame:
    """``key``, MONTH_START and FORECAST for each row of ``names`` and each of ``ahead`` (up to 12) months from ``start`` on.

    ``monthly`` has ``key``, M (year * 12 + month) and N; a month without a row
    counts as 0. Months from ``start`` on are not looked at. Where the bank had nothing
    in the month a year earlier, the mean month takes its place.
    """
    first = start.year * 12 + start.month
    past = monthly.where((F.col("M") < first) & (F.col("M") >= first - MONTHS))
    totals = {r["M"]: r["N"] for r in past.groupBy("M").agg(F.sum("N").alias("N")).collect()}  # at most MONTHS rows
    whole = sum(totals.values())
    coming = F.explode(F.array(*[F.struct(F.add_months(F.lit(start), i).alias("MONTH_START"),
                                          F.lit(float(totals.get(first + i - 12, whole / MONTHS))).alias("EXPECTED")) for i in range(ahead)]))
    own = past.groupBy(key).agg(F.sum("N").alias("OWN"))
    share = F.coalesce("OWN", F.lit(0)) / F.lit(float(max(whole, 1)))
    return names.select(key, coming.alias("COMING")).join(own, key, "left").select(
        key, "COMING.MONTH_START", (share * F.col("COMING.EXPECTED")).alias("FORECAST"))
