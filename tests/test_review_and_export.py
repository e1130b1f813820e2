"""Unusual purchases, the masked export and customer versions, against plain Python versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import billing, cleaning
from ledgerline.operators.profile import profile_columns
from ledgerline.plans import accounts, inputs, merges, quality
from ledgerline.schemas import CUSTOMER_COLUMNS, CUSTOMERS
from ledgerline.sources import tables
from ledgerline.sources.versioned import PartitionedStore

from .compare import assert_same_multiset, rows_of_spark


def test_unusual_purchases(spark, sf0001):
    rows = cleaning.clean_transactions(merges.first_arrivals(tables.card_txns(spark, sf0001))).collect()
    by_card = defaultdict(list)
    for r in rows:
        if r["CUST_CC_NO"] and r["TXN_DATE"] and (r["TRANSACTION_VALUE"] or 0) > 0:
            by_card[r["CUST_CC_NO"]].append(r)
    want = set()
    for bought in by_card.values():
        for r in bought:
            past = [p["TRANSACTION_VALUE"] for p in bought if 1 <= (r["TXN_DATE"] - p["TXN_DATE"]).days <= 90]
            if len(past) >= 10 and r["TRANSACTION_VALUE"] * len(past) > 5 * sum(past):
                want.add((r["TRANSACTION_ID"], len(past), sum(past)))
    got = quality.unusual_transactions(spark, sf0001).collect()
    assert want and {(r["TRANSACTION_ID"], r["HISTORY_COUNT"], r["HISTORY_TOTAL"]) for r in got} == want
    assert len(got) == len(want)


def test_customer_versions(spark, sf001, tmp_path):
    raw = tables.cardholders(spark, sf001)
    history = merges.customer_version_history(spark, sf001)
    latest = history.where("VALID_TO IS NULL").select(*CUSTOMER_COLUMNS)
    assert_same_multiset(rows_of_spark(latest), rows_of_spark(accounts.customer_current_snapshot(spark, sf001).select(*CUSTOMER_COLUMNS)))
    by_key = defaultdict(list)
    for r in history.collect():
        by_key[r["SSN"], r["CREDIT_CARD_NO"]].append(r)
    assert any(len(v) > 1 for v in by_key.values())
    for versions in by_key.values():
        versions.sort(key=lambda r: r["VERSION"])
        assert [r["VERSION"] for r in versions] == list(range(1, len(versions) + 1)) and versions[0]["CHANGED"] == []
        for a, b in zip(versions, versions[1:]):
            assert a["VALID_TO"] == b["VALID_FROM"] and (a["VALID_FROM"] is None or a["VALID_FROM"] < b["VALID_FROM"])
            assert b["CHANGED"] == [c for c in CUSTOMER_COLUMNS if c != "LAST_UPDATED" and a[c] != b[c]]
    late, early = raw.randomSplit([1.0, 1.0], seed=4)
    store = PartitionedStore(spark, str(tmp_path / "versions"))
    for part in (late, early, late):
        stored = merges.merge_customer_versions(store, part)
    assert_same_multiset(rows_of_spark(merges.numbered_versions(stored).drop("CHANGED")), rows_of_spark(history.drop("CHANGED")))


def test_statement_corrections_against_issued_runs(spark, sf0001):
    txns, customers = inputs.transactions(spark, sf0001).cache(), inputs.customers(spark, sf0001).cache()
    amounts = ["PREVIOUS_BALANCE", "CURRENT_CHARGES", "MIN_PAYMENT"]
    found = {(r[0], r[1]): tuple(r[2:]) for r in billing.statement_corrections(txns, customers).collect()}
    full = {(r["CUST_CC_NO"], r["PERIOD_START"]): tuple(r[c] for c in amounts) for r in billing.billing_run(txns, customers).collect()}
    for month in (dt.date(2016, 2, 1), dt.date(2017, 5, 1), dt.date(2018, 12, 1)):
        issue = (month + dt.timedelta(days=32)).replace(day=8)
        arrived = txns.where(F.col("RECEIVED_AT") < F.lit(dt.datetime(issue.year, issue.month, issue.day)))
        issued = {r["CUST_CC_NO"]: tuple(r[c] for c in amounts)
                  for r in billing.billing_run(arrived, customers).where(F.col("PERIOD_START") == F.lit(month)).collect()}
        want = {(card, m): (*issued.get(card, (None,) * 3), *now) for (card, m), now in full.items()
                if m == month and issued.get(card, (None,))[:2] != now[:2]}
        assert want and {k: v for k, v in found.items() if k[1] == month} == want
    txns.unpersist()
    customers.unpersist()


def test_column_profiles(spark):
    rows = [(10, "b", dt.date(2017, 1, 2), Decimal("1.50")), (9, "B", None, Decimal("1.50")), (9, "", dt.date(2016, 1, 2), None),
            (10, "b", None, Decimal("-20.00")), (100, None, None, None)]
    df = spark.createDataFrame(rows, "I int, S string, D date, M decimal(18,2)").withColumn("X", F.lit(None).cast("string"))
    found = {r["COLUMN_NAME"]: tuple(r)[1:] for r in profile_columns(df).collect()}
    assert found == {
        "I": (5, 0, 3, "9", "100", "9", 2), "S": (5, 1, 3, "", "b", "b", 2), "D": (5, 3, 2, "2016-01-02", "2017-01-02", "2016-01-02", 1),
        "M": (5, 2, 2, "-20.00", "1.50", "1.50", 2), "X": (5, 5, 0, None, None, None, 0)}
    assert {tuple(r)[1:] for r in profile_columns(df.limit(0)).collect()} == {(0, 0, 0, None, None, None, 0)}


def test_column_profiles_keep_types_and_sort_nothing(spark):
    most = 2 ** 63 - 1
    rows = [(most, 9.5, Decimal("9" * 16 + ".99"), Decimal("-0.05"), True), (-most - 1, 10.25, Decimal("-" + "9" * 16 + ".99"), Decimal("10"), False),
            (0, None, Decimal("0.05"), Decimal("9"), None)]
    df = spark.createDataFrame(rows, "L long, F double, M decimal(18,2), W decimal(30,4), B boolean")
    profiles = profile_columns(df)
    assert {r["COLUMN_NAME"]: tuple(r)[1:] for r in profiles.collect()} == {
        "L": (3, 0, 3, str(-most - 1), str(most), str(-most - 1), 1), "F": (3, 1, 2, "9.5", "10.25", "9.5", 1),
        "M": (3, 0, 3, "-" + "9" * 16 + ".99", "9" * 16 + ".99", "-" + "9" * 16 + ".99", 1),
        "W": (3, 0, 3, "-0.0500", "10.0000", "-0.0500", 1), "B": (3, 1, 2, "false", "true", "false", 1)}
    # A sort would hold all distinct values of a task at once.
    plan = profiles._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Sort [" not in plan


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_instants_count_in_utc_in_any_session(spark, new_york):
    """A row that arrives at 23:59 UTC on the 7th is in time for the statement; one at 00:00 UTC on the 8th is late."""
    instants = spark.createDataFrame([(1, 1_520_466_300_000_001), (2, 1_520_467_200_000_000)], "ID long, MICROS long").select(
        "ID", F.timestamp_micros("MICROS").alias("RECEIVED_AT"))
    profile = {r["COLUMN_NAME"]: r for r in profile_columns(instants).collect()}["RECEIVED_AT"]
    assert (profile["MIN_VALUE"], profile["MAX_VALUE"]) == ("2018-03-07 23:45:00.000001", "2018-03-08 00:00:00.000000")
    txns = instants.selectExpr("ID as TRANSACTION_ID", "'42' || ID as CUST_CC_NO", "date'2018-02-05' as TXN_DATE", "201802 as TXN_MONTH",
                               "cast(5 as decimal(18,2)) as TRANSACTION_VALUE", "RECEIVED_AT")
    people = spark.createDataFrame([(i, f"42{i}", *[None] * (len(CUSTOMER_COLUMNS) - 2)) for i in (1, 2)], CUSTOMERS)
    assert [r["CUST_CC_NO"] for r in billing.statement_corrections(txns, people).collect()] == ["422"]
