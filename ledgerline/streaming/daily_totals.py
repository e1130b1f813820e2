"""Daily transaction totals per type from the stream; each day closes three days after it starts.

A row is on time when RECEIVED_AT is before 00:00 UTC three days after its
TXN_DATE; later rows are left out. The decision uses only the row itself,
so totals do not depend on batching. Micro-batches write partial totals to
batch-keyed folders (exactly once across restarts).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from ..functions import dates
from ..operators.cleaning import clean_transactions
from ..schemas import CARD_TXNS, MONEY
from .common import PartialTable, file_stream, run_to_end, start

CLOSE_AFTER_DAYS = 3

PARTIALS = StructType([
    StructField("TXN_DATE", DateType()), StructField("TRANSACTION_TYPE", StringType()),
    StructField("TXN_COUNT", LongType()), StructField("TOTAL_VALUE", MONEY),
])


def on_time_rows(clean: DataFrame) -> DataFrame:
    dated = clean.where(F.col("TXN_DATE").isNotNull())
    close = dates.utc_midnight_micros(F.date_add("TXN_DATE", CLOSE_AFTER_DAYS))
    return dated.where(dates.utc_micros(F.col("RECEIVED_AT")) < close)


def partial_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("TXN_DATE", "TRANSACTION_TYPE").agg(
        F.count(F.lit(1)).alias("TXN_COUNT"),
        F.sum("TRANSACTION_VALUE").cast(MONEY).alias("TOTAL_VALUE"))


def _merge_partials() -> list:
    return [F.sum("TXN_COUNT").cast("long").alias("TXN_COUNT"),
            F.sum("TOTAL_VALUE").cast(MONEY).alias("TOTAL_VALUE")]


def _partials(spark: SparkSession, out_dir: str, compact_every: int = 10) -> PartialTable:
    return PartialTable(spark, f"{out_dir}/partials", PARTIALS, ["TXN_DATE", "TRANSACTION_TYPE"],
                        _merge_partials(), compact_every)


def start_daily_type_totals(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                            files_per_batch: int | None = None,
                            available_now: bool = True, compact_every: int = 10) -> StreamingQuery:
    partials = _partials(spark, out_dir, compact_every)

    def process(batch: DataFrame, batch_id: int) -> None:
        partials.write(partial_totals(on_time_rows(clean_transactions(batch))), batch_id)

    stream = file_stream(spark, source_dir, CARD_TXNS, files_per_batch)
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return start(writer, available_now)


def daily_type_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = _partials(spark, out_dir).read()
    merged = parts.groupBy("TXN_DATE", "TRANSACTION_TYPE").agg(*_merge_partials())
    return merged.withColumn("TOTAL_VALUE", F.coalesce(F.col("TOTAL_VALUE"), F.lit(Decimal("0.00"))))


def run_daily_type_totals(spark: SparkSession, source_dir: str, out_dir: str,
                          checkpoint: str, compact_every: int = 10) -> DataFrame:
    run_to_end(start_daily_type_totals(spark, source_dir, out_dir, checkpoint, compact_every=compact_every))
    return daily_type_totals(spark, out_dir)
