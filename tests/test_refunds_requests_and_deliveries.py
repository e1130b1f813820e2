"""Refunds, records at a moment, erasure, forecasts, feed retries and billing by delivery, against plain Python versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import billing, delivery_billing
from ledgerline.plans import accounts, billing as billing_jobs, inputs, merges, quality, reports
from ledgerline.operators.refunds import match_refunds
from ledgerline.sources import feed, tables

from .compare import assert_same_multiset, rows_of_spark


def plain_matches(rows):
    open_, found = defaultdict(list), {}
    valued = [r for r in rows if r[1] and r[2] and r[3]]
    for i, card, day, value in sorted(valued, key=lambda r: (r[2], r[3] < 0, r[0])):
        if value > 0:
            open_[card, value].append((i, day))
        else:
            found[i] = open_[card, -value].pop() if open_[card, -value] else (None, None)
    return found


def test_refunds_take_the_latest_purchase_left(spark, sf001):
    day = [dt.date(2018, 1, d) for d in range(1, 9)]
    rows = [(1, "a", day[0], 5), (2, "a", day[1], 5), (3, "a", day[1], -5), (4, "a", day[2], -5), (5, "a", day[2], -5), (9, "a", day[3], -5),
            (10, "a", day[3], 5), (11, "a", day[4], -5), (12, "a", day[5], -5), (13, "a", day[6], 5), (14, "b", day[6], -5), (15, "a", None, -5),
            (16, None, day[6], -5), (17, "b", day[7], 0), (18, "b", day[7], None), (19, "b", day[7], 7), (8, "a", day[7], -5)]
    rows = [(*r[:3], None if r[3] is None else Decimal(r[3])) for r in rows]
    built = spark.createDataFrame(rows, "TRANSACTION_ID long, CUST_CC_NO string, TXN_DATE date, TRANSACTION_VALUE decimal(18,2)")
    got = {r["TRANSACTION_ID"]: (r["PURCHASE_ID"], r["PURCHASE_DATE"]) for r in match_refunds(built).collect()}
    assert got == plain_matches(rows) and got[9] == (10, day[3]) and got[11] == (None, None)
    txns = inputs.cleaning.clean_transactions(merges.first_arrivals(tables.card_txns(spark, sf001)))
    want = plain_matches([tuple(r) for r in txns.select(*built.columns).collect()])
    found = quality.match_refunds(spark, sf001).collect()
    assert {r["TRANSACTION_ID"]: (r["PURCHASE_ID"], r["PURCHASE_DATE"]) for r in found} == want and len(found) == len(want)
    assert sum(x[0] is not None for x in want.values()) > 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecast_beats_plain_ones_and_ignores_later_rows(spark, data_root, tmp_path, scale):
    folder, start = f"{data_root}/{scale}", dt.date(2018, 10, 1)
    months = [dt.date(2018, m, 1) for m in (10, 11, 12)]
    counts = Counter((r[0], r[1].replace(day=1)) for r in inputs.transactions(spark, folder).where("TXN_DATE is not null").select("BRANCH_CODE", "TXN_DATE").collect())
    found = {(r[0], r[1]): r[2] for r in reports.branch_activity_forecast(spark, folder, start).collect()}
    codes = [r[0] for r in tables.bank_branches(spark, folder).select("BRANCH_CODE").collect()]
    assert set(found) == {(b, m) for b in codes for m in months} and min(found.values()) >= 0
    errors = [sum(abs(guess(b, m) - counts[b, m]) for b, m in found) for guess in (
        lambda b, m: found[b, m], lambda b, m: counts[b, dt.date(2018, 9, 1)], lambda b, m: counts[b, m.replace(year=2017)])]
    assert errors[0] <= min(errors[1:])
    tables.card_txns(spark, folder).where("YEAR < 2018 or MONTH < 10").write.parquet(str(tmp_path / "card_txns.parquet"))
    tables.bank_branches(spark, folder).write.parquet(str(tmp_path / "bank_branches.parquet"))
    assert {(r[0], r[1]): r[2] for r in reports.branch_activity_forecast(spark, str(tmp_path), start).collect()} == found


def test_statements_by_delivery(spark, sf0001, tmp_path):
    """After some deliveries the store equals a full run; a job that stopped goes on; late rows revise later statements."""
    source, target = tmp_path / "tables", str(tmp_path / "statements")
    raw, customers = tables.card_txns(spark, sf0001), inputs.customers(spark, sf0001)
    raw = raw.where(F.col("RECEIVED_AT") >= F.lit("2018-06-01").cast("timestamp"))
    tables.cardholders(spark, sf0001).write.parquet(str(source / "cardholders.parquet"))
    for end in ("2018-09-01", "2018-11-01", "2020-01-01"):
        delivered = raw.where(F.col("RECEIVED_AT") < F.lit(end).cast("timestamp"))
        delivered.write.mode("overwrite").parquet(str(source / "card_txns.parquet"))
        for _ in range(2):  # the second time there is nothing new
            found = billing_jobs.billing_run_by_delivery(spark, str(source), target)
            full = billing.billing_run(billing_jobs.inputs.cleaning.clean_transactions(delivered), customers)
            assert_same_multiset(rows_of_spark(found.select(*schemas.STATEMENT_COLUMNS)), rows_of_spark(full))
    held = {r[0] for r in delivery_billing.named_cards(customers).select("CUST_CC_NO").collect()}
    sums = defaultdict(Decimal)
    billed = {}
    for r in delivery_billing.delivery_totals(inputs.cleaning.clean_transactions(raw)).orderBy("DELIVERY").collect():
        if r["CUST_CC_NO"] in held:
            billed.setdefault(r["DELIVERY"], []).append(r)
    state = {}
    for day, rows in billed.items():
        for r in rows:
            sums[r["CUST_CC_NO"], r["TXN_MONTH"]] += r["MONTH_SUM"] or 0
        for card, month in sums:
            now = (sum(v for (c, m), v in sums.items() if c == card and m < month), sums[card, month])
            old = state.get((card, month))
            if old is None:
                state[card, month] = (now, day, day, 0)
            elif old[0] != now:
                state[card, month] = (now, old[1], day, old[3] + 1)
    got = {(r["CUST_CC_NO"], r["PERIOD_START"].year * 100 + r["PERIOD_START"].month): (r["FIRST_BILLED"], r["LAST_CHANGED"], r["REVISIONS"]) for r in found.collect()}
    assert got == {k: v[1:] for k, v in state.items()} and any(v[2] for v in got.values())
    # Deliveries store only new and changed statements, so there is one more version for each revision.
    versions = delivery_billing.StatementStore(spark, target).versions()
    assert versions.count() == len(got) + sum(v[2] for v in got.values())
