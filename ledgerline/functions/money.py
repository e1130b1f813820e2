"""Money rules of the billing run, in exact decimal arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import MONEY

# Minimum payment: 5% of the new balance, at least 25.00, nothing when nothing is owed.
MIN_PAYMENT_RATE = Decimal("0.05")
MIN_PAYMENT_FLOOR = Decimal("25.00")


def money(c: Column) -> Column:
    """Cast to decimal(18,2)."""
    return c.cast(MONEY)


def money_sum(c: Column) -> Column:
    """Sum of values ignoring nulls, 0.00 when there is none."""
    return money(F.coalesce(F.sum(c), F.lit(Decimal("0.00"))))


def minimum_payment(balance: Column, rate: Decimal = MIN_PAYMENT_RATE,
                    floor: Decimal = MIN_PAYMENT_FLOOR) -> Column:
    """0.00 when the balance is at most 0, else max(floor, balance*rate rounded half up)."""
    pct = F.round(balance * F.lit(rate), 2)
    return money(F.when(balance.isNull(), F.lit(None))
                 .when(balance <= 0, F.lit(Decimal("0.00")))
                 .otherwise(F.greatest(pct, F.lit(floor))))


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half up to two places, 0.00 when whole is 0."""
    ratio = F.try_divide(part.cast("decimal(20,0)") * F.lit(Decimal(100)),
                         whole.cast("decimal(20,0)"))
    return F.coalesce(F.round(ratio, 2), F.lit(Decimal("0.00"))).cast("decimal(5,2)")


def or_zero(c: Column) -> Column:
    """An amount that may be null shown as 0.00, cast to decimal(18,2)."""
    return money(F.coalesce(c, F.lit(Decimal("0.00"))))
