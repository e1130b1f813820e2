"""Column expressions for names, addresses, phone numbers and ZIP codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_name(c: Column) -> Column:
    """Trim spaces, then upper-case the first letter of each space-separated word.

    Only the space character starts a word: 'jean-luc' gives 'Jean-luc' and
    "O'BRIEN" gives "O'brien". Null stays null.
    """
    return F.initcap(F.trim(c))


def lower_name(c: Column) -> Column:
    """Trim spaces and lower-case (middle names)."""
    return F.lower(F.trim(c))


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space, null parts skipped."""
    return F.concat_ws(" ", first, last)


def street_address(street: Column, apt: Column) -> Column:
    """'<street>, Apt# <apt>' from trimmed parts; null when either part is null."""
    return F.concat(F.trim(street), F.lit(", Apt# "), F.trim(apt))


def digits(c: Column) -> Column:
    """Keep only the ASCII digits 0-9."""
    return F.regexp_replace(c.cast("string"), "[^0-9]", "")


def _ten_digit_phone(d: Column) -> Column:
    return F.concat(F.lit("("), F.substring(d, 1, 3), F.lit(")"),
                    F.substring(d, 4, 3), F.lit("-"), F.substring(d, 7, 4))


def customer_phone(c: Column) -> Column:
    """Ten digits give '(ddd)ddd-dddd', seven give '(XXX)ddd-dddd', else 'INVALID'."""
    d = digits(c)
    return (F.when(F.length(d) == 10, _ten_digit_phone(d))
            .when(F.length(d) == 7,
                  F.concat(F.lit("(XXX)"), F.substring(d, 1, 3), F.lit("-"),
                           F.substring(d, 4, 4)))
            .otherwise(F.lit("INVALID")))


def branch_phone(c: Column) -> Column:
    """Ten digits give '(ddd)ddd-dddd'; anything else gives null."""
    d = digits(c)
    return F.when(F.length(d) == 10, _ten_digit_phone(d))


def branch_zip(c: Column, default: str = "99999") -> Column:
    """Numeric ZIP as text: null gives the default, short values are zero-padded to five."""
    s = c.cast("string")
    return (F.when(c.isNull(), F.lit(default))
            .when(F.length(s) < 5, F.lpad(s, 5, "0"))
            .otherwise(s))


def normalized_email(c: Column) -> Column:
    """E-mail trimmed of spaces and lower-cased; empty text becomes null."""
    e = F.lower(F.trim(c))
    return F.when(e != "", e)
