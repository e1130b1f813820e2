"""Joins with a key that holds a third of all rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import spreading
from ledgerline.plans import inputs


@pytest.fixture
def fixed_plans(spark):
    """Without adaptive execution and broadcasts, so that only the plan itself spreads the rows."""
    names = ["spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold"]
    before = [spark.conf.get(n) for n in names]
    spark.conf.set(names[0], "false")
    spark.conf.set(names[1], "-1")
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_heavy_key_is_dealt_over_tasks(spark, fixed_plans, how):
    card = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 100 == 1, None).otherwise(F.concat(F.lit("c"), F.col("id") % 4000))
    rows = spark.range(30_000).select(F.col("id"), card.alias("card"))
    people = spark.createDataFrame([("hot", 1), ("hot", 2), *((f"c{i}", 3) for i in range(0, 4000, 2))], "card string, who int")
    heavy = spreading.heavy_keys(rows, "card")
    assert heavy == ["hot"]
    joined = spreading.spread_join(rows, people, "card", heavy, F.col("id"), how)
    plain = rows.join(people, "card", how)
    assert joined.columns == plain.columns and joined.exceptAll(plain).isEmpty() and joined.count() == plain.count()
    tasks = joined.where("card = 'hot'").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == 8 and max(r["count"] for r in tasks) < 0.3 * sum(r["count"] for r in tasks)


def test_no_rows_have_no_heavy_keys(spark):
    assert spreading.heavy_keys(spark.createDataFrame([], "card string"), "card") == []
