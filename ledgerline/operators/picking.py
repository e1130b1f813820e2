"""Pick one row per key by an ordering, as a partial (map-side combined) aggregate.

``min(struct(order..., payload...))`` keeps one running candidate per key in
each task before the shuffle, so a key holding a large share of the rows
never gathers its rows into one task: only one candidate per key and task is
shuffled. Struct ordering compares field by field, ascending, nulls first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_instant

LONG_MAX = 9_223_372_036_854_775_807


def latest_first(ts: Column) -> Column:
    """A sort key that orders later instants first and null (unknown) last."""
    return F.coalesce(-F.unix_micros(ts), F.lit(LONG_MAX))


def latest_update_first(last_updated: Column) -> Column:
    """Sort key: latest LAST_UPDATED instant first; null or unreadable text last."""
    return latest_first(parse_instant(last_updated))


def pick_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
             payload: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is smallest.

    ``payload`` names the columns to return besides the keys (default: all
    other columns). Ties on the whole tuple pick identical values, so the
    result is deterministic when ``order`` plus ``payload`` covers the row.
    Columns that ``order`` gives by name travel once, as part of the ordering.
    """
    payload = [c for c in (payload if payload is not None else df.columns) if c not in keys]
    order_fields = [(F.col(o) if isinstance(o, str) else o).alias(f"__o{i}") for i, o in enumerate(order)]
    carried = {o: f"__o{i}" for i, o in enumerate(order) if isinstance(o, str)}
    best = F.min(F.struct(*order_fields, *[F.col(c) for c in payload if c not in carried])).alias("__best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"__best.{carried.get(c, c)}").alias(c) for c in payload])
