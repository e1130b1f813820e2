"""Joins in which a single key may hold a large part of all rows.

A shuffle sends all rows of a key to one task. Here the few heavy keys are
dealt over many: their rows get one of several numbers, and the rows they meet
are repeated for each number. All other keys are joined as usual, and no plan
depends on what is measured while it runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key with more than this share of all rows is heavy, so there are at most 1 / share of them.
HEAVY_SHARE = 0.002
#: Tasks that a heavy key's rows are dealt over.
SPREAD = 64
TRACKED = 20_000


def heavy_keys(rows: DataFrame, key: str, share: float = HEAVY_SHARE) -> list:
    """Keys with more than about ``share`` of all rows, from one pass with a sketch of fixed size."""
    top = F.expr(f"approx_top_k(`{key}`, {int(1 / share)}, {TRACKED})").alias("top")
    found = rows.where(F.col(key).isNotNull()).agg(top, F.count(F.lit(1)).alias("n")).first()
    return [x["item"] for x in found["top"] or [] if x["count"] > share * found["n"]]


def spread_join(rows: DataFrame, others: DataFrame, key: str, heavy: Sequence, by: Column, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``others`` on the column ``key`` that both have; ``how`` is inner, left or left_semi.

    Rows of the ``heavy`` keys are dealt by a hash of ``by``, which should
    differ from row to row. ``others`` should have few rows for each heavy key.
    """
    if not heavy:
        return rows.join(others, key, how)
    is_heavy = F.coalesce(F.col(key).isin(list(heavy)), F.lit(False))
    dealt = rows.withColumn("__part", F.when(is_heavy, F.pmod(F.xxhash64(by), F.lit(SPREAD))).otherwise(0).cast("int"))
    parts = F.when(is_heavy, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    return dealt.join(others.withColumn("__part", F.explode(parts)), [key, "__part"], how).drop("__part")
