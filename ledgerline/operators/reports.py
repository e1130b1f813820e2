"""Aggregate reports on spending, customer geography and loan approvals.

Spend per customer sums transactions per person before joining customers, so
the join carries one row per person rather than every transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import money_sum, or_zero, percent
from ..functions.text import full_name
from ..session import settled
from .holders import card_holders
from .picking import latest_update_first, pick_one

LOAN_ATTRIBUTES = ["Credit_History", "Dependents", "Education", "Gender", "Income", "Married",
                   "Property_Area", "Self_Employed"]


def transaction_type_counts(raw_txns: DataFrame) -> DataFrame:
    """Rows per exact TRANSACTION_TYPE (null one group), largest first."""
    return (raw_txns.groupBy("TRANSACTION_TYPE").agg(F.count(F.lit(1)).alias("TRANSACTION_COUNT"))
            .orderBy(F.col("TRANSACTION_COUNT").desc(), F.col("TRANSACTION_TYPE").asc_nulls_first()))


def customer_count_by_state(customers: DataFrame) -> DataFrame:
    """Customer rows per exact CUST_STATE (rows, not people)."""
    return customers.groupBy("CUST_STATE").agg(F.count(F.lit(1)).alias("CUSTOMER_COUNT"))


def top_states(customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` states with most customer rows, ties by state with null first."""
    return (customer_count_by_state(customers)
            .orderBy(F.col("CUSTOMER_COUNT").desc(), F.col("CUST_STATE").asc_nulls_first())
            .limit(k))


def _spend_per_ssn(txns: DataFrame) -> DataFrame:
    return (txns.where(F.col("CUST_SSN").isNotNull()).groupBy("CUST_SSN")
            .agg(F.sum("TRANSACTION_VALUE").alias("SPENT")))


def spend_by_customer(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """Total spend per display name (first and last); namesakes and repeated rows merge.

    Each customer row of a person counts that person's transactions once.
    """
    per_ssn = _spend_per_ssn(txns)
    names = customers.select("SSN", full_name(F.col("FIRST_NAME"), F.col("LAST_NAME"))
                             .alias("CUSTOMER_NAME"))
    joined = per_ssn.join(names, per_ssn.CUST_SSN == names.SSN, "inner")
    return joined.groupBy("CUSTOMER_NAME").agg(money_sum(F.col("SPENT")).alias("TOTAL_SPENT"))


def spend_by_customer_ssn(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """Total spend per person, named by the person's most recently updated row."""
    per_ssn = _spend_per_ssn(txns)
    named = customers.select("SSN", "LAST_UPDATED",
                             full_name(F.col("FIRST_NAME"), F.col("LAST_NAME")).alias("CUSTOMER_NAME"))
    person = pick_one(named, ["SSN"],
                      [latest_update_first(F.col("LAST_UPDATED")), "CUSTOMER_NAME"],
                      ["CUSTOMER_NAME"])
    joined = per_ssn.join(person, per_ssn.CUST_SSN == person.SSN, "inner")
    return joined.select("SSN", "CUSTOMER_NAME",
                         or_zero(F.col("SPENT")).alias("TOTAL_SPENT"))


def top_customers(txns: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` display names with the highest total spend, ties by name."""
    return (spend_by_customer(txns, customers)
            .orderBy(F.col("TOTAL_SPENT").desc(), F.col("CUSTOMER_NAME").asc())
            .limit(k))


def branch_activity(raw_txns: DataFrame, branches: DataFrame) -> DataFrame:
    """Rows and value per BRANCH_CODE of the transactions, with the branch's city and state.

    The branch master is joined after aggregation (one row per code); the
    adaptive planner broadcasts it when its measured size is small.
    """
    per_code = raw_txns.groupBy("BRANCH_CODE").agg(
        F.count(F.lit(1)).alias("TXN_COUNT"), money_sum(F.col("TRANSACTION_VALUE")).alias("TOTAL_VALUE"))
    br = branches.select(F.col("BRANCH_CODE").alias("CODE"), "BRANCH_CITY", "BRANCH_STATE")
    joined = per_code.join(br, per_code.BRANCH_CODE == br.CODE, "left")
    return joined.select("BRANCH_CODE", "TXN_COUNT", "TOTAL_VALUE", "BRANCH_CITY", "BRANCH_STATE")


def branch_monthly_activity(txns: DataFrame, branches: DataFrame) -> DataFrame:
    """Per branch code and month: rows, value and refunds, with the branch's city and state.

    Transactions are summed per code and month first; the branch master then
    joins one row per code (null city and state for codes without a branch).
    """
    per_month = (txns.where(F.col("TXN_MONTH").isNotNull())
                 .groupBy("BRANCH_CODE", "TXN_MONTH")
                 .agg(F.count(F.lit(1)).alias("TXN_COUNT"),
                      money_sum(F.col("TRANSACTION_VALUE")).alias("TOTAL_VALUE"),
                      F.count_if(F.col("TRANSACTION_VALUE") < 0).alias("REFUND_COUNT")))
    br = branches.select(F.col("BRANCH_CODE").alias("CODE"), "BRANCH_CITY", "BRANCH_STATE")
    joined = per_month.join(br, per_month.BRANCH_CODE == br.CODE, "left")
    return joined.select("BRANCH_CODE", "TXN_MONTH", "TXN_COUNT", "TOTAL_VALUE", "REFUND_COUNT",
                         "BRANCH_CITY", "BRANCH_STATE")


def spend_by_state_month(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly count and value per card holder's state; cards without holder left out."""
    per_card = (txns.where(F.col("TXN_MONTH").isNotNull() & F.col("CUST_CC_NO").isNotNull())
                .groupBy("CUST_CC_NO", "TXN_MONTH")
                .agg(F.count(F.lit(1)).alias("N"), F.sum("TRANSACTION_VALUE").alias("S")))
    holders = card_holders(customers).select("CREDIT_CARD_NO", "CUST_STATE")
    joined = per_card.join(holders, per_card.CUST_CC_NO == holders.CREDIT_CARD_NO, "inner")
    return (joined.groupBy("CUST_STATE", "TXN_MONTH")
            .agg(F.sum("N").alias("TXN_COUNT"), money_sum(F.col("S")).alias("TOTAL_VALUE")))


def out_of_state_spend(txns: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Per card holder's state and month: all transactions, and those made at a branch in another state.

    Transactions are summed per card, branch and month first, so a card with
    very many transactions shrinks to one row per branch and month before any
    join. Each branch code then gets one state (its latest updated row; the
    master is small and is broadcast by the adaptive planner when its measured
    size allows), and each card its holder's state. A transaction whose branch
    or holder state is unknown never counts as out of state; cards without a
    holder are left out, as in the state report.
    """
    per_card = (txns.where(F.col("TXN_MONTH").isNotNull() & F.col("CUST_CC_NO").isNotNull())
                .groupBy("CUST_CC_NO", "BRANCH_CODE", "TXN_MONTH")
                .agg(F.count(F.lit(1)).alias("N"), F.sum("TRANSACTION_VALUE").alias("S")))
    branch_state = pick_one(branches.where(F.col("BRANCH_CODE").isNotNull()), ["BRANCH_CODE"],
                            [latest_update_first(F.col("LAST_UPDATED")), "BRANCH_STATE"],
                            ["BRANCH_STATE"]).withColumnRenamed("BRANCH_CODE", "CODE")
    located = per_card.join(branch_state, per_card.BRANCH_CODE == branch_state.CODE, "left")
    holders = card_holders(customers).select("CREDIT_CARD_NO", "CUST_STATE")
    # States are typed in either case, and with spaces around them.
    joined = located.join(holders, located.CUST_CC_NO == holders.CREDIT_CARD_NO, "inner").withColumns(
        {c: F.upper(F.trim(c)) for c in ("BRANCH_STATE", "CUST_STATE")})
    away = F.coalesce(F.col("BRANCH_STATE") != F.col("CUST_STATE"), F.lit(False))
    return (joined.groupBy("CUST_STATE", "TXN_MONTH")
            .agg(F.sum("N").alias("TXN_COUNT"), money_sum(F.col("S")).alias("TOTAL_VALUE"),
                 F.coalesce(F.sum(F.when(away, F.col("N"))), F.lit(0)).cast("long")
                 .alias("OUT_OF_STATE_COUNT"),
                 money_sum(F.when(away, F.col("S"))).alias("OUT_OF_STATE_VALUE")))


def _month_index(yyyymm) -> F.Column:
    """Months since year 0 of a yyyymm month number, so that differences count months."""
    return F.floor(yyyymm / 100) * 12 + yyyymm % 100


def inactive_cards(txns: DataFrame, customers: DataFrame, min_months: int = 6) -> DataFrame:
    """Held cards whose last transaction month lies ``min_months`` or more before the latest one.

    The latest month of all is the largest of the cards' last months, so the
    transactions are read once. Each card's last month is a map-side combined maximum, so a card with
    very many transactions costs one row per task before the shuffle; only
    the inactive cards are then joined to their holders. Cards without any
    dated transaction are not listed (the unused-customer check covers those).
    """
    dated = txns.where(F.col("TXN_MONTH").isNotNull() & F.col("CUST_CC_NO").isNotNull())
    per_card = settled(dated.groupBy("CUST_CC_NO").agg(F.max("TXN_MONTH").alias("LAST_TXN_MONTH")))
    latest = per_card.agg(F.max("LAST_TXN_MONTH")).first()[0]
    if latest is None:
        per_card = per_card.withColumn("MONTHS_INACTIVE", F.lit(None).cast("int"))
    else:
        per_card = per_card.withColumn(
            "MONTHS_INACTIVE",
            (_month_index(F.lit(latest)) - _month_index(F.col("LAST_TXN_MONTH"))).cast("int"))
    quiet = per_card.where(F.col("MONTHS_INACTIVE") >= F.lit(min_months))
    holders = card_holders(customers).select("CREDIT_CARD_NO", "SSN", "FIRST_NAME", "LAST_NAME")
    joined = quiet.join(holders, quiet.CUST_CC_NO == holders.CREDIT_CARD_NO, "inner")
    return joined.select("CREDIT_CARD_NO", "SSN",
                         full_name(F.col("FIRST_NAME"), F.col("LAST_NAME")).alias("CUSTOMER_NAME"),
                         "LAST_TXN_MONTH", "MONTHS_INACTIVE")


def monthly_spend_by_type(txns: DataFrame) -> DataFrame:
    """Per month and exact type: rows, value and refunds (values below zero)."""
    return (txns.where(F.col("TXN_MONTH").isNotNull())
            .groupBy("TXN_MONTH", "TRANSACTION_TYPE")
            .agg(F.count(F.lit(1)).alias("TXN_COUNT"),
                 money_sum(F.col("TRANSACTION_VALUE")).alias("TOTAL_VALUE"),
                 F.count_if(F.col("TRANSACTION_VALUE") < 0).alias("REFUND_COUNT")))


def _approved(status) -> F.Column:
    return F.coalesce(status == F.lit("Y"), F.lit(False))


def self_employed() -> F.Column:
    """Applicants whose Self_Employed is exactly 'Yes' (case and spaces matter)."""
    return F.col("Self_Employed") == F.lit("Yes")


def approval_rate(loans: DataFrame, where: F.Column) -> DataFrame:
    """Approved count, total and approval percentage of the applicants matching ``where``."""
    se = loans.where(where)
    agg = se.agg(F.count_if(_approved(F.col("Application_Status"))).alias("APPROVED"),
                 F.count(F.lit(1)).alias("TOTAL"))
    return agg.select("APPROVED", "TOTAL",
                      percent(F.col("APPROVED"), F.col("TOTAL")).alias("APPROVAL_RATE"))


def self_employed_approval_rate(loans: DataFrame) -> DataFrame:
    """Approved count, total and approval percentage of self-employed applicants."""
    return approval_rate(loans, self_employed())


def approval_breakdown(loans: DataFrame, where: F.Column) -> DataFrame:
    """Two rows, 'Approved' and 'Not Approved' (the rest, null status included)."""
    rate = approval_rate(loans, where)
    wide = rate.select(F.col("APPROVED").alias("Approved"),
                       (F.col("TOTAL") - F.col("APPROVED")).alias("Not Approved"))
    return wide.unpivot([], ["Approved", "Not Approved"], "Status", "Count")


def self_employed_approval_breakdown(loans: DataFrame) -> DataFrame:
    """Approved versus not approved self-employed applicants, always two rows."""
    return approval_breakdown(loans, self_employed())


def approval_rate_by_segment(loans: DataFrame) -> DataFrame:
    """Per attribute and exact value (null included): total, approved and approval rate."""
    as_text = loans.select(
        _approved(F.col("Application_Status")).alias("IS_APPROVED"),
        *[F.col(a).cast("string").alias(a) for a in LOAN_ATTRIBUTES])
    long = as_text.unpivot(["IS_APPROVED"], LOAN_ATTRIBUTES, "ATTRIBUTE", "VALUE")
    agg = long.groupBy("ATTRIBUTE", "VALUE").agg(
        F.count(F.lit(1)).alias("TOTAL"), F.count_if(F.col("IS_APPROVED")).alias("APPROVED"))
    return agg.select("ATTRIBUTE", "VALUE", "TOTAL", "APPROVED",
                      percent(F.col("APPROVED"), F.col("TOTAL")).alias("APPROVAL_RATE"))
