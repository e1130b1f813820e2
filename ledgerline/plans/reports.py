"""Report jobs: spending by category, customer geography, top customers, loan approvals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reports
from ..operators.forecast import forecast_counts
from ..sources import tables
from . import inputs


def transaction_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions per exact type, largest first (spending-by-category report)."""
    return reports.transaction_type_counts(tables.card_txns(spark, tables_dir))


def customer_count_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows per state of residence."""
    return reports.customer_count_by_state(tables.cardholders(spark, tables_dir))


def top_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten states with the most customer rows (customer-geography report)."""
    return reports.top_states(tables.cardholders(spark, tables_dir))


def spend_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total spend per customer display name; namesakes merge."""
    return reports.spend_by_customer(inputs.transactions(spark, tables_dir),
                                     inputs.customers(spark, tables_dir))


def spend_by_customer_ssn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total spend per person, keyed by SSN so namesakes stay apart."""
    return reports.spend_by_customer_ssn(inputs.transactions(spark, tables_dir),
                                         inputs.customers(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten display names with the highest total spend (top-customers report)."""
    return reports.top_customers(inputs.transactions(spark, tables_dir),
                                 inputs.customers(spark, tables_dir))


def branch_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction count and value per branch, with the branch's city and state."""
    return reports.branch_activity(tables.card_txns(spark, tables_dir),
                                   tables.bank_branches(spark, tables_dir))


def branch_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly transaction count, value and refunds per branch, for branch staffing reports."""
    return reports.branch_monthly_activity(inputs.transactions(spark, tables_dir),
                                           tables.bank_branches(spark, tables_dir))


def out_of_state_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spend per card holder's state, with the part made at branches in other states."""
    return reports.out_of_state_spend(inputs.transactions(spark, tables_dir),
                                      inputs.customers(spark, tables_dir),
                                      tables.bank_branches(spark, tables_dir))


def inactive_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held cards with no transaction in the last six months of the table, for retention offers."""
    return reports.inactive_cards(inputs.transactions(spark, tables_dir),
                                  inputs.customers(spark, tables_dir))


def spend_by_state_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly transaction count and value per card holder's state of residence."""
    return reports.spend_by_state_month(inputs.transactions(spark, tables_dir),
                                        inputs.customers(spark, tables_dir))


def monthly_spend_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly transaction count, value and refunds per transaction type."""
    return reports.monthly_spend_by_type(inputs.transactions(spark, tables_dir))


def self_employed_approval_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved, total and approval percentage of self-employed loan applicants."""
    return reports.self_employed_approval_rate(tables.loan_apps(spark, tables_dir))


def self_employed_approval_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved versus not approved self-employed applicants, as two chart rows."""
    return reports.self_employed_approval_breakdown(tables.loan_apps(spark, tables_dir))


def approval_rate_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approval counts and rates for every value of every applicant attribute."""
    return reports.approval_rate_by_segment(tables.loan_apps(spark, tables_dir))


def branch_activity_forecast(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2018, 10, 1)) -> DataFrame:
    """Expected number of transactions of every branch in each of the three months from ``start`` on."""
    day = F.col("TXN_DATE")
    txns = inputs.transactions(spark, tables_dir).where(day < F.lit(start))
    monthly = txns.groupBy("BRANCH_CODE", (F.year(day) * 12 + F.month(day)).alias("M")).agg(F.count(F.lit(1)).alias("N"))
    return forecast_counts(monthly, tables.bank_branches(spark, tables_dir), "BRANCH_CODE", start)
