"""Row order of listing jobs, printable lines, and properties of the physical plans."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerline.operators.billing import write_statement_documents
from ledgerline.plans import billing, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_orders(spark, sf001):
    tc = reports.transaction_type_counts(spark, sf001).collect()
    keys = [(-r[1], r[0] is not None, r[0] or "") for r in tc]
    assert keys == sorted(keys)
    ts = reports.top_states(spark, sf001).collect()
    assert len(ts) == 10
    keys = [(-r[1], r[0] is not None, r[0] or "") for r in ts]
    assert keys == sorted(keys)
    tcu = reports.top_customers(spark, sf001).collect()
    keys = [(-r[1], r[0]) for r in tcu]
    assert keys == sorted(keys) and len(tcu) == 10


def test_each_statement_is_one_document_with_all_its_lines_in_order(spark, sf0001):
    statements = {(r["CUST_CC_NO"], r["PERIOD_START"]): r for r in billing.monthly_statements_all(spark, sf0001).collect()}
    lines = {}
    for r in billing.statement_lines_all(spark, sf0001).orderBy("TIMEID", "TRANSACTION_ID").collect():
        lines.setdefault((r["CUST_CC_NO"], r["PERIOD_START"]), []).append(r)
    docs = billing.statement_documents(spark, sf0001).collect()
    assert len(docs) == len(statements) and {(r[0], r[1]) for r in docs} == set(statements)
    for r in docs:
        text, statement = r["DOCUMENT"].split("\n"), statements[r["CUST_CC_NO"], r["PERIOD_START"]]
        assert text[0] == f"Statement for {r['PERIOD_START']:%B %Y}" and text[2].startswith(f"Please pay at least ${statement['MIN_PAYMENT']} by ")
        body = text[5:-1]
        assert [x[:10].replace("-", "") for x in body] == [x["TIMEID"] for x in lines[r["CUST_CC_NO"], r["PERIOD_START"]]]
        assert text[-1].startswith("Balance on ") and f": ${statement['NEW_BALANCE']}, " in text[-1]


def test_single_card_services_agree_with_billing_run(spark, sf001):
    run = billing.monthly_statements_all(spark, sf001).where(
        (F.col("CUST_CC_NO") == billing.DEFAULT_CARD) & (F.col("PERIOD_START") == dt.date(2018, 11, 1))
    ).collect()
    one = billing.monthly_statement(spark, sf001).collect()
    assert one == run and len(one) == 1
    charges = billing.current_charges(spark, sf001).collect()[0]
    prev = billing.previous_balance(spark, sf001).collect()[0]
    assert charges["CURRENT_CHARGES"] == one[0]["CURRENT_CHARGES"]
    assert prev["PREVIOUS_BALANCE"] == one[0]["PREVIOUS_BALANCE"]


def test_no_statement_for_unknown_card_or_quiet_month(spark, sf001):
    assert billing.monthly_statement(spark, sf001, card="0000000000000000").count() == 0
    assert billing.previous_balance(spark, sf001, card="0000000000000000").collect()[0][0] == 0
    assert billing.current_charges(spark, sf001, card="0000000000000000").collect()[0][0] == 0


def test_previous_balance_is_preceding_new_balance(spark, sf001):
    rows = billing.monthly_statements_all(spark, sf001).orderBy("CUST_CC_NO", "PERIOD_START").collect()
    last = {}
    for r in rows:
        if r["CUST_CC_NO"] in last:
            assert r["PREVIOUS_BALANCE"] == last[r["CUST_CC_NO"]]
        last[r["CUST_CC_NO"]] = r["NEW_BALANCE"]


def test_lookup_gives_at_most_one_row(spark, sf001):
    from ledgerline.plans import accounts
    assert accounts.customer_lookup(spark, sf001).count() == 1
    assert accounts.customer_lookup(spark, sf001, ssn=1).count() == 0


def test_statement_documents_print_in_reading_order(spark, sf0001, tmp_path):
    docs = billing.statement_documents(spark, sf0001)
    out = tmp_path / "docs"
    write_statement_documents(docs, str(out))
    printed = "".join(f.read_text(encoding="utf-8") for f in sorted(out.glob("PERIOD_START=2017-03-01/*.txt")))
    march = docs.where(F.col("PERIOD_START") == dt.date(2017, 3, 1)).orderBy("CUST_CC_NO").collect()
    assert march and printed == "".join(f"{r['DOCUMENT']}\n\n" for r in march)
