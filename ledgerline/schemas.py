"""Declared schemas of the raw inputs and the cleaned tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CARDHOLDERS = _schema(
    ("SSN", LongType()), ("CREDIT_CARD_NO", StringType()),
    ("FIRST_NAME", StringType()), ("MIDDLE_NAME", StringType()),
    ("LAST_NAME", StringType()), ("STREET_NAME", StringType()),
    ("APT_NO", StringType()), ("CUST_CITY", StringType()),
    ("CUST_STATE", StringType()), ("CUST_COUNTRY", StringType()),
    ("CUST_ZIP", StringType()), ("CUST_PHONE", StringType()),
    ("CUST_EMAIL", StringType()), ("LAST_UPDATED", StringType()),
)

CARD_TXNS = _schema(
    ("TRANSACTION_ID", LongType()), ("CREDIT_CARD_NO", StringType()),
    ("CUST_SSN", LongType()), ("BRANCH_CODE", LongType()),
    ("TRANSACTION_TYPE", StringType()), ("TRANSACTION_VALUE", MONEY),
    ("YEAR", LongType()), ("MONTH", LongType()), ("DAY", LongType()),
    ("RECEIVED_AT", TimestampType()),
)

BANK_BRANCHES = _schema(
    ("BRANCH_CODE", LongType()), ("BRANCH_NAME", StringType()),
    ("BRANCH_STREET", StringType()), ("BRANCH_CITY", StringType()),
    ("BRANCH_STATE", StringType()), ("BRANCH_ZIP", LongType()),
    ("BRANCH_PHONE", StringType()), ("LAST_UPDATED", StringType()),
)

LOAN_FIELDS = (
    ("Application_ID", StringType()), ("Application_Status", StringType()),
    ("Credit_History", LongType()), ("Dependents", StringType()),
    ("Education", StringType()), ("Gender", StringType()),
    ("Income", StringType()), ("Married", StringType()),
    ("Property_Area", StringType()), ("Self_Employed", StringType()),
)
LOAN_APPS = _schema(*LOAN_FIELDS)

LOAN_FEED = _schema(
    ("FETCH_ID", LongType()), ("URL", StringType()),
    ("FETCHED_AT", TimestampType()), ("STATUS_CODE", IntegerType()),
    ("BODY", StringType()),
)

LOAN_FEED_URLS = _schema(
    ("URL_ID", LongType()), ("URL", StringType()),
    ("REPLIES", ArrayType(_schema(("STATUS_CODE", IntegerType()), ("BODY", StringType())))),
)

ACCOUNT_EDITS = _schema(
    ("SSN", LongType()), ("FIELD", StringType()), ("NEW_VALUE", StringType()),
    ("SEQ", LongType()), ("EDITED_AT", TimestampType()),
)

ACCOUNT_REQUESTS = _schema(
    ("REQUEST_ID", LongType()), ("REQUESTED_AT", TimestampType()),
    ("OPERATION", StringType()), ("ZIP_TEXT", StringType()),
    ("CARD_TEXT", StringType()), ("SSN_TEXT", StringType()),
    ("MONTH_TEXT", StringType()), ("YEAR_TEXT", StringType()),
    ("START_TEXT", StringType()), ("END_TEXT", StringType()),
)

RAW = {
    "cardholders": CARDHOLDERS,
    "card_txns": CARD_TXNS,
    "bank_branches": BANK_BRANCHES,
    "loan_apps": LOAN_APPS,
    "loan_feed": LOAN_FEED,
    "loan_feed_urls": LOAN_FEED_URLS,
    "account_edits": ACCOUNT_EDITS,
    "account_requests": ACCOUNT_REQUESTS,
}

CUSTOMERS = _schema(
    ("SSN", LongType()), ("CREDIT_CARD_NO", StringType()),
    ("FIRST_NAME", StringType()), ("MIDDLE_NAME", StringType()),
    ("LAST_NAME", StringType()), ("CUST_CITY", StringType()),
    ("CUST_STATE", StringType()), ("CUST_COUNTRY", StringType()),
    ("CUST_ZIP", StringType()), ("CUST_EMAIL", StringType()),
    ("LAST_UPDATED", StringType()), ("FULL_STREET_ADDRESS", StringType()),
    ("CUST_PHONE", StringType()),
)
CUSTOMER_COLUMNS = [f.name for f in CUSTOMERS.fields]

BRANCHES = _schema(
    ("BRANCH_CODE", LongType()), ("BRANCH_NAME", StringType()),
    ("BRANCH_STREET", StringType()), ("BRANCH_CITY", StringType()),
    ("BRANCH_STATE", StringType()), ("BRANCH_ZIP", StringType()),
    ("LAST_UPDATED", StringType()), ("BRANCH_PHONE", StringType()),
)

TRANSACTIONS = _schema(
    ("TRANSACTION_ID", LongType()), ("CUST_CC_NO", StringType()),
    ("CUST_SSN", LongType()), ("BRANCH_CODE", LongType()),
    ("TRANSACTION_TYPE", StringType()), ("TRANSACTION_VALUE", MONEY),
    ("RECEIVED_AT", TimestampType()), ("TIMEID", StringType()),
    ("TXN_DATE", DateType()), ("TXN_MONTH", IntegerType()),
)
TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS.fields]

STATEMENTS = _schema(
    ("CUST_CC_NO", StringType()), ("CUSTOMER_NAME", StringType()),
    ("PERIOD_START", DateType()), ("PERIOD_END", DateType()),
    ("PREVIOUS_BALANCE", MONEY), ("CURRENT_CHARGES", MONEY),
    ("NEW_BALANCE", MONEY), ("MIN_PAYMENT", MONEY), ("DUE_DATE", DateType()),
)
STATEMENT_COLUMNS = [f.name for f in STATEMENTS.fields]

TABLE_CHECK = _schema(
    ("TABLE_NAME", StringType()), ("ROW_COUNT", LongType()),
    ("MATCHES", BooleanType()),
)
