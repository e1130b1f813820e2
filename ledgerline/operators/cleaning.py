"""Cleaning of raw customers, branches and transactions.

Each cleaner is one projection (:func:`apply_mapping`): no shuffle, every
input row kept, unknown columns passed through.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import dates, text


def apply_mapping(df: DataFrame, derive: Mapping[str, Column] | None = None,
                  drop: Sequence[str] = (), rename: Mapping[str, str] | None = None) -> DataFrame:
    """Derive, drop and rename columns in a single projection; other columns pass through.

    A derived column that already exists is replaced in place, unless it is
    also dropped, in which case the new value moves to the end; new derived
    columns are appended in the given order. Every expression reads the input
    columns, so derivations may use columns that are dropped or renamed.
    """
    derive = dict(derive or {})
    rename = dict(rename or {})
    dropped = set(drop)
    out, placed = [], set()
    for c in df.columns:
        if c in dropped:
            continue
        expr = derive.get(c, F.col(f"`{c}`"))
        out.append(expr.alias(rename.get(c, c)))
        placed.add(c)
    out += [expr.alias(name) for name, expr in derive.items() if name not in placed]
    return df.select(*out)


def clean_customers(raw: DataFrame) -> DataFrame:
    """Normalise names, build FULL_STREET_ADDRESS and format CUST_PHONE.

    STREET_NAME and APT_NO are replaced by FULL_STREET_ADDRESS; the formatted
    phone moves to the last column.
    """
    return apply_mapping(
        raw,
        derive={
            "FIRST_NAME": text.title_name(F.col("FIRST_NAME")),
            "MIDDLE_NAME": text.lower_name(F.col("MIDDLE_NAME")),
            "LAST_NAME": text.title_name(F.col("LAST_NAME")),
            "FULL_STREET_ADDRESS": text.street_address(F.col("STREET_NAME"), F.col("APT_NO")),
            "CUST_PHONE": text.customer_phone(F.col("CUST_PHONE")),
        },
        drop=["STREET_NAME", "APT_NO", "CUST_PHONE"],
    )


def clean_branches(raw: DataFrame) -> DataFrame:
    """Default and pad BRANCH_ZIP; format BRANCH_PHONE and move it last."""
    return apply_mapping(
        raw,
        derive={"BRANCH_ZIP": text.branch_zip(F.col("BRANCH_ZIP")),
                "BRANCH_PHONE": text.branch_phone(F.col("BRANCH_PHONE"))},
        drop=["BRANCH_PHONE"],
    )


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Rename the card column and replace YEAR, MONTH, DAY by TIMEID, TXN_DATE, TXN_MONTH."""
    y, m, d = F.col("YEAR"), F.col("MONTH"), F.col("DAY")
    return apply_mapping(
        raw,
        derive={"TIMEID": dates.time_id(y, m, d),
                "TXN_DATE": dates.calendar_date(y, m, d),
                "TXN_MONTH": dates.calendar_month_key(y, m, d)},
        drop=["YEAR", "MONTH", "DAY"],
        rename={"CREDIT_CARD_NO": "CUST_CC_NO"},
    )
