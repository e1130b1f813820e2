"""Key-based merge (upsert) of incoming rows into a stored table.

The stored rows and the incoming batch are unioned and one row per key is
picked by a total ordering. Because the pick depends only on the set of
candidate rows, merging batches in any split and order, or merging a batch
again, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import settled
from ..sources.versioned import PartitionedStore
from .picking import pick_one


def merge_by_key(stored: DataFrame | None, incoming: DataFrame, keys: Sequence[str],
                 order: Sequence[Column | str], columns: Sequence[str]) -> DataFrame:
    """Rows of ``stored`` and ``incoming``, one per ``keys``: the first by ``order``."""
    rows = incoming.select(*columns)
    if stored is not None:
        rows = stored.select(*columns).unionByName(rows)
    return pick_one(rows, keys, order, [c for c in columns if c not in keys]).select(*columns)


def merge_into_store(store: PartitionedStore, incoming: DataFrame, keys: Sequence[str],
                     order: Sequence[Column | str], columns: Sequence[str], part: Column) -> DataFrame:
    """Merge a batch into ``store``, reading and writing only the partitions that its keys fall into.

    ``part`` gives a row's partition number and must depend on ``keys`` alone.
    Returns the whole table, which has no rows if none ever came.
    """
    batch = settled(incoming.select(*columns, F.coalesce(part, F.lit(-1)).cast("int").alias("PART")))
    touched = [r["PART"] for r in batch.select("PART").distinct().collect()]
    merged = merge_by_key(store.read(touched), batch, ["PART", *keys], order, ["PART", *columns])
    store.replace(merged)
    whole = store.current()
    return (incoming.limit(0) if whole is None else whole).select(*columns)
