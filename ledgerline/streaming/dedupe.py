"""Dropping resent transactions from the stream, remembering each id for 30 days.

A row is kept unless a kept row with the same TRANSACTION_ID arrived at most
30 days earlier (or at the same instant). The memory is a state table of
(TRANSACTION_ID, LAST_KEPT) versioned per micro-batch.

Of most ids a micro-batch can keep one row at most: the first row (by arrival,
ties by the other columns) that comes more than 30 days after the id's last
kept row, since every later one lies within 30 days of it. That first row is
picked with a partial aggregate, so an id with a very large number of copies
never gathers them in one task. Only ids whose copies are further apart can
have more kept rows. Their rows are cut into consecutive slices spanning less
than 30 days, each of which keeps one row of an id at most, and the slices are
taken one after another.

After each batch the state takes the kept rows and forgets ids whose last kept
row is more than 30 days before the batch's end, so it stays bounded by the
30-day volume.

Rows must arrive in RECEIVED_AT order across batches, as the source delivers them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from ..operators.picking import pick_one
from ..schemas import CARD_TXNS
from ..session import settled
from .common import BatchState, file_stream, read_batches, run_to_end, start, write_batch

MEMORY_DAYS = 30
MEMORY_MICROS = MEMORY_DAYS * 86_400_000_000
TIE_ORDER = ["RECEIVED_AT", "CREDIT_CARD_NO", "CUST_SSN", "BRANCH_CODE", "TRANSACTION_TYPE",
             "TRANSACTION_VALUE", "YEAR", "MONTH", "DAY"]

STATE = StructType([StructField("TRANSACTION_ID", LongType()),
                    StructField("LAST_KEPT", TimestampType())])


def dedupe_slice(rows: DataFrame, state: DataFrame) -> DataFrame:
    """Kept rows of a slice spanning less than 30 days, given the state before it."""
    cols = rows.columns
    joined = rows.join(state, "TRANSACTION_ID", "left")
    gap = F.unix_micros("RECEIVED_AT") - F.unix_micros("LAST_KEPT")
    eligible = joined.where(F.col("LAST_KEPT").isNull() | (gap > MEMORY_MICROS)).select(*cols)
    return pick_one(eligible, ["TRANSACTION_ID"], TIE_ORDER).select(*cols)


def next_state(state: DataFrame, kept: DataFrame, newest_micros: int) -> DataFrame:
    """Latest kept instant per id, forgetting ids kept more than 30 days before ``newest_micros``."""
    merged = state.unionByName(kept.select("TRANSACTION_ID", F.col("RECEIVED_AT").alias("LAST_KEPT")))
    latest = merged.groupBy("TRANSACTION_ID").agg(F.max("LAST_KEPT").alias("LAST_KEPT"))
    return latest.where(F.unix_micros("LAST_KEPT") >= F.lit(newest_micros - MEMORY_MICROS))


def _arrival_span(rows: DataFrame) -> tuple[int | None, int | None]:
    """First and last RECEIVED_AT in microseconds."""
    return tuple(rows.agg(F.min(F.unix_micros("RECEIVED_AT")), F.max(F.unix_micros("RECEIVED_AT"))).first())


def far_apart(rows: DataFrame, state: DataFrame) -> DataFrame:
    """The ids with a row more than 30 days after the one that is kept first, or was kept last."""
    spans = rows.groupBy("TRANSACTION_ID").agg(F.min(F.unix_micros("RECEIVED_AT")).alias("FIRST"),
                                               F.max(F.unix_micros("RECEIVED_AT")).alias("LAST"))
    before = F.unix_micros("LAST_KEPT")
    kept = F.when(F.col("FIRST") - before <= MEMORY_MICROS, before).otherwise(F.col("FIRST"))
    return spans.join(state, "TRANSACTION_ID", "left").where(F.col("LAST") - kept > MEMORY_MICROS).select("TRANSACTION_ID")


def dedupe_slices(rows: DataFrame, state: DataFrame) -> list[DataFrame]:
    """Kept rows of each consecutive 30-day slice."""
    start, newest = _arrival_span(rows)
    kept_parts = []
    while start is not None and start <= newest:
        end = start + MEMORY_MICROS  # slice [start, end) spans less than 30 days
        part = rows.where((F.unix_micros("RECEIVED_AT") >= start) & (F.unix_micros("RECEIVED_AT") < end))
        # Fix each slice's results so that later slices do not recompute the whole chain.
        kept_parts.append(settled(dedupe_slice(part, state)))
        state = settled(next_state(state, kept_parts[-1], min(end - 1, newest)))
        start = end
    return kept_parts


def dedupe_batch(rows: DataFrame, state: DataFrame, span: tuple[int | None, int | None] | None = None) -> DataFrame:
    """Kept rows of one micro-batch, given the state before it and, where it is known, the span of its arrivals."""
    oldest, newest = span or _arrival_span(rows)
    if oldest is None or newest - oldest < MEMORY_MICROS:
        return dedupe_slice(rows, state)
    apart = settled(far_apart(rows, state))
    same_id = rows["TRANSACTION_ID"].eqNullSafe(apart["TRANSACTION_ID"])
    out = dedupe_slice(rows.join(apart, same_id, "left_anti"), state)
    for kept in dedupe_slices(settled(rows.join(apart, same_id, "left_semi")), state.join(apart, "TRANSACTION_ID", "left_semi")):
        out = out.unionByName(kept)
    return out


def start_dedupe(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                 files_per_batch: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    memory = BatchState(spark, f"{out_dir}/state", STATE)

    def process(batch: DataFrame, batch_id: int) -> None:
        before = memory.before(batch_id)
        span = _arrival_span(batch)
        written = write_batch(dedupe_batch(batch, before, span), f"{out_dir}/kept", batch_id)
        kept = spark.read.schema(CARD_TXNS).parquet(written)
        newest = span[1]
        memory.write(batch_id, before if newest is None else next_state(before, kept, newest))

    stream = file_stream(spark, source_dir, CARD_TXNS, files_per_batch)
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return start(writer, available_now)


def kept_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/kept", CARD_TXNS)


def run_dedupe(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str) -> DataFrame:
    run_to_end(start_dedupe(spark, source_dir, out_dir, checkpoint))
    return kept_rows(spark, out_dir)
