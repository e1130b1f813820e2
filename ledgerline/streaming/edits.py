"""Applying customer edits as they are committed, from a stream read in SEQ order.

Each micro-batch splits its edits into rejected ones (unknown field or a
value that does not convert), written once to the quarantine under the
batch's id, and valid ones, merged into the table of winning edits: per SSN
and column the edit with the highest SEQ. Taking the highest SEQ does not
depend on how edits were batched, and the winners table is versioned per
batch, so a restart applies each edit exactly once. The current customer
table is the cleaned customers with the winners applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..operators import edits
from ..schemas import ACCOUNT_EDITS
from .common import BatchState, file_stream, read_batches, run_to_end, start, write_batch

WINNERS = StructType([StructField("SSN", LongType()), StructField("COLUMN_NAME", StringType()),
                      StructField("SEQ", LongType()), StructField("NEW_VALUE", StringType())])
REJECTED = StructType(ACCOUNT_EDITS.fields + [StructField("REASON", StringType())])


def start_apply_edits(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                      files_per_batch: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    winners = BatchState(spark, f"{out_dir}/winners", WINNERS)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        write_batch(edits.rejected_edits(rows), f"{out_dir}/rejected", batch_id)
        incoming = edits.valid_edits(rows).select("SSN", "COLUMN_NAME", "SEQ", "NEW_VALUE")
        merged = edits.latest_per_column(winners.before(batch_id).unionByName(incoming))
        winners.write(batch_id, merged)
        rows.unpersist()

    stream = file_stream(spark, source_dir, ACCOUNT_EDITS, files_per_batch)
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return start(writer, available_now)


def current_customers(spark: SparkSession, customers: DataFrame, out_dir: str) -> DataFrame:
    """The customer table with every edit applied so far."""
    return edits.apply_winners(customers, BatchState(spark, f"{out_dir}/winners", WINNERS).latest())


def rejected(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quarantined edits, each once, with REASON."""
    return read_batches(spark, f"{out_dir}/rejected", REJECTED)


def run_apply_edits(spark: SparkSession, customers: DataFrame, source_dir: str, out_dir: str,
                    checkpoint: str) -> DataFrame:
    run_to_end(start_apply_edits(spark, source_dir, out_dir, checkpoint))
    return current_customers(spark, customers, out_dir)
