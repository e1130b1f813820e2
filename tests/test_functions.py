"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions import dates, money, text


def _one(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_names_and_address(spark):
    rows = [(" jean-luc ", "MARIE ", "o'BRIEN", "12 Elm St ", " 4"),
            ("zoë", None, "mcDONALD", None, "7"),
            (None, " Ann", "  ", "1 Main", None)]
    schema = "f string, m string, l string, s string, a string"
    df = spark.createDataFrame(rows, schema)
    got = df.select(text.title_name(F.col("f")), text.lower_name(F.col("m")),
                    text.title_name(F.col("l")),
                    text.street_address(F.col("s"), F.col("a"))).collect()
    assert [tuple(r) for r in got] == [
        ("Jean-luc", "marie", "O'brien", "12 Elm St, Apt# 4"),
        ("Zoë", None, "Mcdonald", None),
        (None, "ann", "", None),
    ]


def test_phones(spark):
    # Made-up phone numbers in the layouts the customer file uses.
    raw = ["2125550100", "(212) 555-0100", "+1 212 555 0100", "555-0100", "n/a", "", None,
           "212.555.0100 x12", "٢١٢٥٥٥٠١٠٠"]
    cust = _one(spark, [(r,) for r in raw], "p string", text.customer_phone(F.col("p")))
    assert cust == ["(212)555-0100", "(212)555-0100", "INVALID", "(XXX)555-0100", "INVALID",
                    "INVALID", "INVALID", "INVALID", "INVALID"]
    branch = _one(spark, [(r,) for r in raw], "p string", text.branch_phone(F.col("p")))
    assert branch == ["(212)555-0100", "(212)555-0100", None, None, None, None, None, None, None]


def test_branch_zip(spark):
    got = _one(spark, [(1234,), (None,), (98631,), (813157845,), (7,)], "z long",
               text.branch_zip(F.col("z")))
    assert got == ["01234", "99999", "98631", "813157845", "00007"]


def test_time_id_and_calendar(spark):
    rows = [(2017, 2, 30), (2017, 13, 1), (2016, 2, 29), (2017, 11, 5), (2018, 1, 32),
            (None, 1, 1), (2017, 100, 3), (5, 3, 4), (2019, 2, 29), (2000, 2, 29), (1900, 2, 29)]
    df = spark.createDataFrame(rows, "y long, m long, d long")
    y, m, d = F.col("y"), F.col("m"), F.col("d")
    got = df.select(dates.time_id(y, m, d), dates.calendar_date(y, m, d),
                    dates.calendar_month_key(y, m, d)).collect()
    assert [tuple(r) for r in got] == [
        ("20170230", None, None),
        ("20171301", None, None),
        ("20160229", dt.date(2016, 2, 29), 201602),
        ("20171105", dt.date(2017, 11, 5), 201711),
        ("20180132", None, None),
        (None, None, None),
        ("201710003", None, None),
        ("50304", dt.date(5, 3, 4), 503),
        ("20190229", None, None),
        ("20000229", dt.date(2000, 2, 29), 200002),
        ("19000229", None, None),
    ]


def test_due_date_clamps(spark):
    got = _one(spark, [(dt.date(2019, 1, 31),), (dt.date(2019, 4, 30),), (dt.date(2018, 12, 31),)],
               "d date", dates.due_date(F.col("d")))
    assert got == [dt.date(2019, 2, 28), dt.date(2019, 5, 30), dt.date(2019, 1, 31)]


def test_minimum_payment(spark):
    vals = [Decimal("509.70"), Decimal("0.00"), Decimal("-5.00"), Decimal("100.00"),
            Decimal("10000.10"), None]
    got = _one(spark, [(v,) for v in vals], "b decimal(18,2)", money.minimum_payment(F.col("b")))
    assert got == [Decimal("25.49"), Decimal("0.00"), Decimal("0.00"), Decimal("25.00"),
                   Decimal("500.01"), None]


def test_percent_rounds_half_up(spark):
    got = _one(spark, [(46, 70), (0, 0), (1, 8), (2, 3)], "a long, t long",
               money.percent(F.col("a"), F.col("t")))
    assert got == [Decimal("65.71"), Decimal("0.00"), Decimal("12.50"), Decimal("66.67")]


def test_apply_mapping_keeps_unknown_columns_in_place(spark):
    from ledgerline.operators.cleaning import apply_mapping
    df = spark.createDataFrame([(1, "a", "x", 5)], "K long, A string, EXTRA string, B long")
    out = apply_mapping(df, derive={"A": F.upper("A"), "C": F.col("B") + 1, "B": F.col("B") * 2},
                        drop=["B"], rename={"K": "KEY"})
    assert out.columns == ["KEY", "A", "EXTRA", "C", "B"]
    assert tuple(out.first()) == (1, "A", "x", 6, 10)
