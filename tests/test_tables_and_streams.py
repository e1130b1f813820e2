"""Stored tables and streams: reruns, batch splits, restarts and failed reads."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cleaning
from ledgerline.plans import accounts, merges
from ledgerline.sources import files, tables
from ledgerline.sources.versioned import PartitionedStore
from ledgerline.streaming import charges, dedupe, loader

from .compare import assert_same_multiset, rows_of_spark


def _rows(df):
    return rows_of_spark(df)


def test_customer_merge_ignores_batch_split_order_and_repeats(spark, sf001, tmp_path):
    raw = tables.cardholders(spark, sf001)
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=3)
    store = PartitionedStore(spark, str(tmp_path / "customers"))
    for part in reversed(parts):
        merges.merge_customers(store, part)
    merges.merge_customers(store, parts[1])  # merging a batch again changes nothing
    expected = accounts.customer_current_snapshot(spark, sf001)
    assert_same_multiset(_rows(store.current().select(*expected.columns)), _rows(expected))


def test_small_merge_leaves_other_partitions_alone(spark, sf001, tmp_path):
    raw = tables.cardholders(spark, sf001)
    store = PartitionedStore(spark, str(tmp_path / "customers"))
    merges.merge_customers(store, raw)
    before = store.partitions()
    merges.merge_customers(store, raw.limit(1))
    after = store.partitions()
    assert len(before) > 10 and len([p for p in after if after[p] != before[p]]) == 1


def test_transaction_merge_keeps_latest_delivery(spark, sf001, tmp_path):
    raw = tables.card_txns(spark, sf001)
    late, early = raw.randomSplit([1.0, 1.0], seed=5)
    store = PartitionedStore(spark, str(tmp_path / "transactions"))
    merges.merge_transactions(store, late)
    merges.merge_transactions(store, early)
    merges.merge_transactions(store, late)
    got = store.current()
    assert got.count() == raw.select("TRANSACTION_ID").distinct().count()
    clean = cleaning.clean_transactions(raw)
    latest = clean.groupBy("TRANSACTION_ID").agg(F.max("RECEIVED_AT").alias("R"))
    joined = got.join(latest, "TRANSACTION_ID")
    assert joined.where(F.col("RECEIVED_AT") != F.col("R")).count() == 0


def test_csv_text_is_quoted_where_needed(spark, tmp_path):
    rows = [(1, " edge "), (2, None), (3, ""), (4, 'say "hi", twice'), (5, "two\nlines"), (6, "plain text")]
    frame = spark.createDataFrame(rows, "ID int, NAME string").coalesce(1)
    files.write_csv(frame, str(tmp_path / "csv"))
    text = next((tmp_path / "csv").glob("part-*")).read_text()
    assert text == 'ID,NAME\n1," edge "\n2,\n3,""\n4,"say ""hi"", twice"\n5,"two\nlines"\n6,plain text\n'
    assert files.read_csv(spark, str(tmp_path / "csv"), frame.schema).collect() == frame.collect()
    files.write_csv(frame.limit(0), str(tmp_path / "none"))
    assert files.read_csv(spark, str(tmp_path / "none"), frame.schema).isEmpty()


def _stage(spark, df, dest, order_col, parts):
    lo, hi = df.agg(F.min(F.unix_micros(order_col)), F.max(F.unix_micros(order_col))).first()
    width = (hi - lo + 1) / parts
    tagged = df.withColumn("S", F.floor((F.unix_micros(order_col) - lo) / width))
    for s in range(parts):
        tagged.where(F.col("S") == s).drop("S").coalesce(1).write.mode("append").parquet(dest)


def test_stream_load_survives_a_restart_without_duplicates(spark, sf0001, tmp_path):
    raw = tables.card_txns(spark, sf0001)
    src, out, ck = (str(tmp_path / p) for p in ("src", "table", "ck"))
    first, rest = raw.where(F.col("RECEIVED_AT") < "2017-06-01"), raw.where(F.col("RECEIVED_AT") >= "2017-06-01")
    _stage(spark, first, src, "RECEIVED_AT", 3)
    loader.load_transactions(spark, src, out, ck)
    loader.load_transactions(spark, src, out, ck)  # nothing new arrived: no change
    _stage(spark, rest, src, "RECEIVED_AT", 3)
    got = loader.load_transactions(spark, src, out, ck)
    assert_same_multiset(_rows(got), _rows(cleaning.clean_transactions(raw)))
    assert os.path.isdir(os.path.join(out, "_spark_metadata"))


def test_stream_charges_do_not_depend_on_batching(spark, sf0001, tmp_path):
    raw = tables.card_txns(spark, sf0001)
    results = []
    for parts, compact_every in ((1, 0), (5, 2)):
        base = tmp_path / f"p{parts}"
        _stage(spark, raw, str(base / "src"), "RECEIVED_AT", parts)
        results.append(_rows(charges.run_monthly_charges(spark, str(base / "src"), str(base / "out"),
                                                         str(base / "ck"), compact_every, 1)))
        late = charges.late_rows(spark, str(base / "out"))
        assert late.count() == sum(int(r[4][1]) for r in results[-1])
    assert os.path.isdir(tmp_path / "p5" / "out" / "partials" / "compacted")
    assert sorted(results[0]) == sorted(results[1])


def test_stream_dedupe_restart_keeps_memory(spark, tmp_path):
    # Made-up deliveries of two ids: copies 10 days apart are dropped, 40 days apart kept.
    rows = [(1, "4210000000000001", 1, 1, "Gas", "5.00", 2018, 1, 1, "2018-01-01 00:00:00"),
            (1, "4210000000000001", 1, 1, "Gas", "5.00", 2018, 1, 1, "2018-01-11 00:00:00"),
            (2, "4210000000000002", 2, 1, "Gas", "7.00", 2018, 1, 2, "2018-01-12 00:00:00"),
            (1, "4210000000000001", 1, 1, "Gas", "5.00", 2018, 1, 1, "2018-02-15 00:00:00"),
            (2, "4210000000000002", 2, 1, "Gas", "7.00", 2018, 1, 2, "2018-02-01 00:00:00")]
    df = spark.createDataFrame(rows, "TRANSACTION_ID long, CREDIT_CARD_NO string, CUST_SSN long, "
                               "BRANCH_CODE long, TRANSACTION_TYPE string, TRANSACTION_VALUE string, "
                               "YEAR long, MONTH long, DAY long, RECEIVED_AT string")
    df = tables.conform(df, tables.schemas.CARD_TXNS)
    src, out, ck = (str(tmp_path / p) for p in ("src", "out", "ck"))
    df.where(F.col("RECEIVED_AT") < "2018-01-20").coalesce(1).write.parquet(src)
    dedupe.run_dedupe(spark, src, out, ck)
    df.where(F.col("RECEIVED_AT") >= "2018-01-20").coalesce(1).write.mode("append").parquet(src)
    kept = dedupe.run_dedupe(spark, src, out, ck).select("TRANSACTION_ID", "RECEIVED_AT").collect()
    got = sorted((r[0], str(r[1])) for r in kept)
    assert got == [(1, "2018-01-01 00:00:00"), (1, "2018-02-15 00:00:00"), (2, "2018-01-12 00:00:00")]


def test_stream_dedupe_reads_arrival_times_once(spark, sf0001, tmp_path, monkeypatch):
    spans, measure = [], dedupe._arrival_span
    monkeypatch.setattr(dedupe, "_arrival_span", lambda rows: spans.append(measure(rows)) or spans[-1])
    arrived = F.unix_micros("RECEIVED_AT")
    raw = tables.card_txns(spark, sf0001)
    first = raw.agg(F.min(arrived)).first()[0]
    # Less than 30 days of arrivals, each delivered twice.
    rows = raw.where(arrived - first < 20 * 86_400_000_000)
    rows.unionByName(rows).coalesce(1).write.parquet(str(tmp_path / "src"))
    kept = dedupe.run_dedupe(spark, *(str(tmp_path / p) for p in ("src", "out", "ck")))
    assert kept.count() == rows.select("TRANSACTION_ID").distinct().count() > 0
    assert len(spans) == 1 and spans[0][0] == first


def test_stream_dedupe_cuts_up_only_ids_with_distant_copies(spark):
    # Made-up deliveries, as days after 2018-01-01. Ids 3 and 4 were kept on day -10 before.
    days = {1: [0, 29, 30], 2: [0, 31, 60, 70], 3: [1, 20], 4: [5, 25, 50, 60], 5: [95]}
    rows = spark.createDataFrame([(i, d) for i, ds in days.items() for d in ds], "TRANSACTION_ID long, D int")
    arrived = "timestamp_micros(unix_micros(timestamp'2018-01-01 00:00:00') + {} * 86400000000L)"
    rows = tables.conform(rows.selectExpr("TRANSACTION_ID", "D AS DAY", arrived.format("D") + " AS RECEIVED_AT"), tables.schemas.CARD_TXNS)
    state = spark.createDataFrame([(3,), (4,)], "TRANSACTION_ID long").selectExpr("TRANSACTION_ID", arrived.format("-10") + " AS LAST_KEPT")
    assert {r[0] for r in dedupe.far_apart(rows, state).collect()} == {2, 4}
    kept = dedupe.dedupe_batch(rows, state).select("TRANSACTION_ID", "DAY").collect()
    assert sorted(map(tuple, kept)) == [(1, 0), (2, 0), (2, 31), (2, 70), (4, 25), (4, 60), (5, 95)]


def test_stream_load_can_run_continuously(spark, sf0001, tmp_path):
    raw = tables.card_txns(spark, sf0001)
    src, out, ck = (str(tmp_path / p) for p in ("src", "table", "ck"))
    _stage(spark, raw, src, "RECEIVED_AT", 2)
    query = loader.start_transactions_load(spark, src, out, ck, available_now=False)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = loader.load_transactions_table(spark, out)
    assert_same_multiset(_rows(got), _rows(cleaning.clean_transactions(raw)))


def test_approval_breakdown_sums_to_total(spark, sf001):
    from ledgerline.plans import reports
    rate = reports.self_employed_approval_rate(spark, sf001).first()
    rows = dict(reports.self_employed_approval_breakdown(spark, sf001).collect())
    assert set(rows) == {"Approved", "Not Approved"}
    assert rows["Approved"] == rate["APPROVED"] and sum(rows.values()) == rate["TOTAL"]


def test_edits_applied_twice_give_the_same_table(spark, sf001, tmp_path):
    from ledgerline.operators import edits
    from ledgerline.plans import inputs
    once = accounts.update_customers(spark, sf001, str(tmp_path / "one"))
    twice = accounts.update_customers(spark, sf001, str(tmp_path / "two"))
    assert sorted(_rows(once)) == sorted(_rows(twice))
    # Applying the same edits to the edited table changes nothing for people
    # whose SSN no edit touches (an SSN edit re-keys its rows).
    raw_edits = tables.account_edits(spark, sf001)
    ssn_edits = raw_edits.where(F.lower(F.trim("FIELD")) == "ssn")
    touched = ssn_edits.select("SSN").union(
        ssn_edits.select(F.trim("NEW_VALUE").try_cast("long").alias("SSN"))).distinct()
    again = edits.apply_edits(edits.apply_edits(inputs.customers(spark, sf001), raw_edits), raw_edits)
    assert_same_multiset(_rows(again.join(touched, "SSN", "left_anti")),
                         _rows(once.join(touched, "SSN", "left_anti")))


def test_ten_edits_leave_most_stored_customers_alone(spark, sf001, tmp_path):
    from ledgerline.operators import edits
    store = merges.PartitionedStore(spark, str(tmp_path / "customers"))
    customers = merges.merge_customers(store, tables.cardholders(spark, sf001)).cache()
    before, people = store.partitions(), [r[0] for r in customers.select("SSN").distinct().orderBy("SSN").limit(10).collect()]
    # Made up for the test: nine new cities, and one person whose number was wrong.
    changes = spark.createDataFrame([(ssn, "cust_city", "Newtown", i) for i, ssn in enumerate(people[1:])] + [(people[0], "SSN", "123", 99)],
                                    "SSN long, FIELD string, NEW_VALUE string, SEQ long")
    want = _rows(edits.apply_edits(customers, changes))
    assert_same_multiset(_rows(merges.edit_customers(store, changes).select(*customers.columns)), want)
    after = store.partitions()
    assert before.keys() <= after.keys() and sum(after[p] == path for p, path in before.items()) >= len(before) - 11 > 40
    customers.unpersist()
