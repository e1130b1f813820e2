"""Operators on small rows built here, including odd ones (nulls, repeats, ties, bad values).

All names, card numbers, SSNs and feed bodies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerline import schemas
from ledgerline.operators import billing, cleaning, edits
from ledgerline.sources.tables import conform


def _customers(spark, rows):
    cols = ["SSN", "CREDIT_CARD_NO", "FIRST_NAME", "MIDDLE_NAME", "LAST_NAME", "STREET_NAME", "APT_NO",
            "CUST_CITY", "CUST_STATE", "CUST_COUNTRY", "CUST_ZIP", "CUST_PHONE", "CUST_EMAIL",
            "LAST_UPDATED"]
    full = [dict(zip(cols, [None] * len(cols)), **r) for r in rows]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in full],
                               ", ".join(f"{c} string" for c in cols))
    return cleaning.clean_customers(conform(df, schemas.CARDHOLDERS))


def _txns(spark, rows):
    cols = ["TRANSACTION_ID", "CREDIT_CARD_NO", "CUST_SSN", "BRANCH_CODE", "TRANSACTION_TYPE",
            "TRANSACTION_VALUE", "YEAR", "MONTH", "DAY", "RECEIVED_AT"]
    df = spark.createDataFrame(rows, schemas.CARD_TXNS)
    return cleaning.clean_transactions(df.select(*cols))


def test_billing_run_on_built_rows(spark):
    customers = _customers(spark, [
        {"SSN": "200", "CREDIT_CARD_NO": "C1", "FIRST_NAME": "zed", "LAST_NAME": "late",
         "LAST_UPDATED": "2018-01-01T00:00:00.000+00:00"},
        {"SSN": "100", "CREDIT_CARD_NO": "C1", "FIRST_NAME": "amy", "LAST_NAME": None,
         "LAST_UPDATED": "2017-01-01T00:00:00.000+00:00"},
        {"SSN": "100", "CREDIT_CARD_NO": "C1", "FIRST_NAME": "amy", "LAST_NAME": "new",
         "LAST_UPDATED": "2018-06-01T00:00:00.000-05:00"},
    ])
    ts = dt.datetime(2019, 1, 1)
    txns = _txns(spark, [
        (1, "C1", 100, 1, "Gas", Decimal("509.70"), 2019, 1, 15, ts),
        (2, "C1", 100, 1, "Gas", Decimal("-600.00"), 2019, 2, 2, ts),
        (3, "C1", 100, 1, "Gas", None, 2019, 3, 3, ts),          # a month with only a null value
        (4, "C1", 100, 1, "Gas", Decimal("10.00"), 2019, 2, 30, ts),  # no such day: never billed
        (5, "C9", 100, 1, "Gas", Decimal("5.00"), 2019, 1, 1, ts),    # card without holder
        (1, "C1", 100, 1, "Gas", Decimal("509.70"), 2019, 1, 15, ts),  # repeated row counts again
    ])
    got = {r["PERIOD_START"]: r for r in billing.billing_run(txns, customers).collect()}
    assert sorted(got) == [dt.date(2019, 1, 1), dt.date(2019, 2, 1), dt.date(2019, 3, 1)]
    jan, feb, mar = (got[dt.date(2019, m, 1)] for m in (1, 2, 3))
    assert jan["CUSTOMER_NAME"] == "Amy New"  # lowest SSN, then the latest update
    assert (jan["PREVIOUS_BALANCE"], jan["CURRENT_CHARGES"], jan["NEW_BALANCE"], jan["MIN_PAYMENT"]) == (
        Decimal("0.00"), Decimal("1019.40"), Decimal("1019.40"), Decimal("50.97"))
    assert jan["DUE_DATE"] == dt.date(2019, 2, 28)
    assert (feb["NEW_BALANCE"], feb["MIN_PAYMENT"]) == (Decimal("419.40"), Decimal("25.00"))
    assert (mar["CURRENT_CHARGES"], mar["NEW_BALANCE"]) == (Decimal("0.00"), Decimal("419.40"))
    assert feb["DUE_DATE"] == dt.date(2019, 3, 28)


def test_edits_on_built_rows(spark):
    customers = _customers(spark, [
        {"SSN": "100", "CREDIT_CARD_NO": "C1", "FIRST_NAME": "ann", "CUST_CITY": "Oldtown"},
        {"SSN": "100", "CREDIT_CARD_NO": "C2", "FIRST_NAME": "ann", "CUST_CITY": "Oldtown"},
        {"SSN": "200", "CREDIT_CARD_NO": "C3", "FIRST_NAME": "bob", "CUST_EMAIL": "bob@example.test"},
    ])
    rows = [
        (100, " cust_city ", "Newtown", 1), (100, "CUST_CITY", "Latest Town", 5),
        (100, "SALARY", "1", 2), (100, "SSN", "12-34", 3), (200, "CUST_EMAIL", None, 4),
        (300, "FIRST_NAME", "Nobody", 6), (200, None, "x", 7), (200, "SSN", " 201 ", 8),
        (100, "CUST_PHONE = '1', LAST_NAME", "x", 9),
    ]
    raw = spark.createDataFrame([(a, b, c, d, dt.datetime(2019, 1, 1)) for a, b, c, d in rows],
                                schemas.ACCOUNT_EDITS)
    audit = {r["SEQ"]: r["OUTCOME"] for r in edits.audit_edits(raw, customers).collect()}
    assert audit == {1: "superseded", 5: "applied", 2: "unknown_field", 3: "bad_value", 4: "applied",
                     6: "unknown_ssn", 7: "unknown_field", 8: "applied", 9: "unknown_field"}
    out = {r["CREDIT_CARD_NO"]: r for r in edits.apply_edits(customers, raw).collect()}
    assert out["C1"]["CUST_CITY"] == out["C2"]["CUST_CITY"] == "Latest Town"
    assert out["C3"]["CUST_EMAIL"] is None and out["C3"]["SSN"] == 201
    assert out["C1"]["SSN"] == 100


def test_out_of_state_spend_on_built_rows(spark):
    from ledgerline.operators import reports
    customers = _customers(spark, [
        {"SSN": "100", "CREDIT_CARD_NO": "C1", "FIRST_NAME": "amy", "CUST_STATE": " pa",
         "LAST_UPDATED": "2018-01-01T00:00:00.000+00:00"},
        {"SSN": "200", "CREDIT_CARD_NO": "C2", "FIRST_NAME": "bob", "CUST_STATE": None},
    ])
    branch_cols = [f.name for f in schemas.BANK_BRANCHES.fields]
    branch_rows = [
        {"BRANCH_CODE": 1, "BRANCH_STATE": "PA", "LAST_UPDATED": "2018-01-01T00:00:00.000+00:00"},
        # the same code again, updated later and moved to another state: the later row wins
        {"BRANCH_CODE": 2, "BRANCH_STATE": "PA", "LAST_UPDATED": "2017-01-01T00:00:00.000+00:00"},
        {"BRANCH_CODE": 2, "BRANCH_STATE": "NJ", "LAST_UPDATED": "2018-01-01T00:00:00.000+00:00"},
        {"BRANCH_CODE": 3, "BRANCH_STATE": None},
    ]
    branches = spark.createDataFrame(
        [tuple(r.get(c) for c in branch_cols) for r in branch_rows], schemas.BANK_BRANCHES)
    ts = dt.datetime(2019, 1, 1)
    txns = _txns(spark, [
        (1, "C1", 100, 1, "Gas", Decimal("10.00"), 2019, 1, 5, ts),   # home state
        (2, "C1", 100, 2, "Gas", Decimal("20.00"), 2019, 1, 6, ts),   # branch now in NJ
        (2, "C1", 100, 2, "Gas", Decimal("20.00"), 2019, 1, 6, ts),   # repeated row counts again
        (3, "C1", 100, 3, "Gas", Decimal("40.00"), 2019, 1, 7, ts),   # branch state unknown
        (4, "C1", 100, 9, "Gas", Decimal("80.00"), 2019, 1, 8, ts),   # code without a branch
        (5, "C1", 100, 2, "Gas", None, 2019, 2, 1, ts),               # only a null value
        (6, "C2", 200, 2, "Gas", Decimal("5.00"), 2019, 1, 9, ts),    # holder state unknown
        (7, "C9", 100, 2, "Gas", Decimal("5.00"), 2019, 1, 9, ts),    # card without holder
        (8, "C1", 100, 2, "Gas", Decimal("5.00"), 2019, 2, 30, ts),   # no such day
    ])
    got = {(r["CUST_STATE"], r["TXN_MONTH"]): (r["TXN_COUNT"], r["TOTAL_VALUE"], r["OUT_OF_STATE_COUNT"],
                                              r["OUT_OF_STATE_VALUE"])
           for r in reports.out_of_state_spend(txns, customers, branches).collect()}
    assert got == {
        ("PA", 201901): (5, Decimal("170.00"), 2, Decimal("40.00")),
        ("PA", 201902): (1, Decimal("0.00"), 1, Decimal("0.00")),
        (None, 201901): (1, Decimal("5.00"), 0, Decimal("0.00")),
    }


def test_inactive_cards_on_built_rows(spark):
    from ledgerline.operators import reports
    customers = _customers(spark, [
        {"SSN": "100", "CREDIT_CARD_NO": "C1", "FIRST_NAME": "amy", "LAST_NAME": "old"},
        {"SSN": "200", "CREDIT_CARD_NO": "C2", "FIRST_NAME": "bob", "LAST_NAME": None},
        {"SSN": "300", "CREDIT_CARD_NO": "C3", "FIRST_NAME": "cy", "LAST_NAME": "busy"},
    ])
    ts = dt.datetime(2019, 1, 1)
    txns = _txns(spark, [
        (1, "C1", 100, 1, "Gas", Decimal("1.00"), 2018, 7, 31, ts),   # six months before the latest
        (2, "C2", 200, 1, "Gas", Decimal("1.00"), 2018, 8, 1, ts),    # five months before
        (3, "C3", 300, 1, "Gas", Decimal("1.00"), 2019, 1, 2, ts),    # the latest month
        (4, "C2", 200, 1, "Gas", Decimal("1.00"), 2019, 2, 30, ts),   # no such day: ignored
        (5, "C9", 100, 1, "Gas", Decimal("1.00"), 2017, 1, 1, ts),    # card without holder
        (6, "C2", 200, 1, "Gas", None, 2017, 1, 1, ts),               # older row of a card
    ])
    got = [tuple(r) for r in reports.inactive_cards(txns, customers).collect()]
    assert got == [("C1", 100, "Amy Old", 201807, 6)]
    assert reports.inactive_cards(txns.limit(0), customers).count() == 0
