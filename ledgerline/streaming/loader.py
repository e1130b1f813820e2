"""Continuous load of arriving card transactions into the month-partitioned transaction table.

Each arriving row is cleaned (a projection, no state) and appended by the
file sink, which records every committed batch in the table's own log
(``_spark_metadata``) together with the query checkpoint. A restarted query
resumes after the last committed batch and readers only see committed
files, so every source row lands exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.cleaning import clean_transactions
from ..schemas import CARD_TXNS, TRANSACTION_COLUMNS
from .common import file_stream, run_to_end, start


def start_transactions_load(spark: SparkSession, source_dir: str, table_dir: str,
                            checkpoint: str, files_per_batch: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Start the load; with ``available_now`` it stops once the arrived files are loaded."""
    cleaned = clean_transactions(file_stream(spark, source_dir, CARD_TXNS, files_per_batch))
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).partitionBy("TXN_MONTH"))
    return start(writer.option("path", table_dir), available_now)


def load_transactions(spark: SparkSession, source_dir: str, table_dir: str,
                      checkpoint: str) -> DataFrame:
    """Load everything that has arrived, then return the transaction table."""
    run_to_end(start_transactions_load(spark, source_dir, table_dir, checkpoint))
    return spark.read.parquet(table_dir).select(*TRANSACTION_COLUMNS)


def load_transactions_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The loaded transaction table (only files of committed batches)."""
    return spark.read.parquet(table_dir).select(*TRANSACTION_COLUMNS)
