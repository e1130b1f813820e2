"""Running monthly charges per card from the transaction stream.

A month closes at 00:00 UTC on the 8th day of the following month. Each row
is on time or late by its own RECEIVED_AT against its month's close, so the
outcome never depends on how rows were grouped into micro-batches. Each
micro-batch writes its partial sums per card and month, and its late rows
to the late-rows table, to folders keyed by its batch id (exactly once
across restarts). The running charges are the sum of the partials.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, IntegerType, StructField, StructType

from ..functions import dates
from ..operators.cleaning import clean_transactions
from ..schemas import CARD_TXNS, MONEY, TRANSACTIONS
from .common import PartialTable, file_stream, read_batches, run_to_end, start, write_batch

CLOSE_GRACE_DAYS = 7

PARTIALS = StructType([
    StructField("CUST_CC_NO", StringType()), StructField("TXN_MONTH", IntegerType()),
    StructField("ON_TIME_COUNT", LongType()), StructField("CHARGES", MONEY),
    StructField("LATE_COUNT", LongType()),
])


def classify(clean: DataFrame) -> DataFrame:
    """Clean rows with a card and month, each tagged ON_TIME against its month's close."""
    rows = clean.where(F.col("CUST_CC_NO").isNotNull() & F.col("TXN_MONTH").isNotNull())
    close = dates.month_close_micros(F.trunc("TXN_DATE", "month"), CLOSE_GRACE_DAYS)
    return rows.withColumn("ON_TIME", dates.utc_micros(F.col("RECEIVED_AT")) < close)


def partial_charges(tagged: DataFrame) -> DataFrame:
    on_time = F.col("ON_TIME")
    return tagged.groupBy("CUST_CC_NO", "TXN_MONTH").agg(
        F.count_if(on_time).alias("ON_TIME_COUNT"),
        F.sum(F.when(on_time, F.col("TRANSACTION_VALUE"))).cast(MONEY).alias("CHARGES"),
        F.count_if(~on_time).alias("LATE_COUNT"))


def _merge_partials() -> list:
    return [F.sum("ON_TIME_COUNT").cast("long").alias("ON_TIME_COUNT"),
            F.sum("CHARGES").cast(MONEY).alias("CHARGES"),
            F.sum("LATE_COUNT").cast("long").alias("LATE_COUNT")]


def _partials(spark: SparkSession, out_dir: str, compact_every: int = 10) -> PartialTable:
    return PartialTable(spark, f"{out_dir}/partials", PARTIALS, ["CUST_CC_NO", "TXN_MONTH"],
                        _merge_partials(), compact_every)


def start_monthly_charges(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                          files_per_batch: int | None = None,
                          available_now: bool = True, compact_every: int = 10) -> StreamingQuery:
    partials, late_dir = _partials(spark, out_dir, compact_every), f"{out_dir}/late_rows"

    def process(batch: DataFrame, batch_id: int) -> None:
        tagged = classify(clean_transactions(batch)).persist()
        partials.write(partial_charges(tagged), batch_id)
        write_batch(tagged.where(~F.col("ON_TIME")).drop("ON_TIME"), late_dir, batch_id)
        tagged.unpersist()

    stream = file_stream(spark, source_dir, CARD_TXNS, files_per_batch)
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return start(writer, available_now)


def monthly_charges(spark: SparkSession, out_dir: str) -> DataFrame:
    """Charges per card and month from all committed micro-batches."""
    parts = _partials(spark, out_dir).read()
    merged = parts.groupBy("CUST_CC_NO", "TXN_MONTH").agg(*_merge_partials())
    return merged.withColumn("CHARGES", F.coalesce(F.col("CHARGES"), F.lit(Decimal("0.00"))))


def late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows that arrived after their month closed."""
    late_schema = StructType(TRANSACTIONS.fields)
    return read_batches(spark, f"{out_dir}/late_rows", late_schema)


def run_monthly_charges(spark: SparkSession, source_dir: str, out_dir: str,
                        checkpoint: str, compact_every: int = 10,
                        files_per_batch: int | None = None) -> DataFrame:
    run_to_end(start_monthly_charges(spark, source_dir, out_dir, checkpoint, files_per_batch, compact_every=compact_every))
    return monthly_charges(spark, out_dir)
