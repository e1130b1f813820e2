"""Resolving one customer row per card or per person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import CUSTOMER_COLUMNS
from .picking import latest_update_first, pick_one


HOLDER_COLUMNS = ["SSN", "FIRST_NAME", "LAST_NAME", "CUST_STATE", "CUST_ZIP"]


def card_holders(customers: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The holder of each card: the customer row with the lowest SSN, then latest update.

    Returns one row per non-null CREDIT_CARD_NO with the holder's ``columns``
    (default: SSN, names, state and ZIP). Rows still tied after SSN and
    update time (repeated rows) fall to the smallest names, state and ZIP.
    Only the needed columns travel through the aggregate.
    """
    columns = list(columns or HOLDER_COLUMNS)
    ties = [c for c in ["FIRST_NAME", "LAST_NAME", "CUST_STATE", "CUST_ZIP"] + columns
            if c != "SSN"]
    ties = list(dict.fromkeys(ties))
    return pick_one(
        customers.where(F.col("CREDIT_CARD_NO").isNotNull()),
        keys=["CREDIT_CARD_NO"],
        order=["SSN", latest_update_first(F.col("LAST_UPDATED")), *ties],
        payload=[c for c in columns if c != "CREDIT_CARD_NO"],
    )


def current_customers(customers: DataFrame) -> DataFrame:
    """Latest version of each (SSN, CREDIT_CARD_NO) row, repeats removed.

    Latest LAST_UPDATED instant wins (null or unreadable text is oldest);
    remaining ties go to the row sorting first by its other columns.
    """
    others = [c for c in CUSTOMER_COLUMNS if c not in ("SSN", "CREDIT_CARD_NO")]
    picked = pick_one(
        customers, keys=["SSN", "CREDIT_CARD_NO"],
        order=[latest_update_first(F.col("LAST_UPDATED")), *others],
        payload=others,
    )
    return picked.select(*CUSTOMER_COLUMNS)
