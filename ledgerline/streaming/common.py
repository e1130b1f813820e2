"""Shared pieces of the streaming jobs: sources, batch-keyed outputs and per-batch state.

Exactly-once output from ``foreachBatch``: every micro-batch writes its
results to a new attempt folder below a folder named after its batch id.
When a stopped query restarts, Spark re-runs the last uncommitted batch with
the same id and the same input (its offsets were logged before it ran); the
rerun commits a newer attempt, and readers take only the newest committed
attempt of each batch. Earlier attempts are never deleted, only ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ..sources.versioned import attempt_path, latest_attempt, list_dirs


def file_stream(spark: SparkSession, source_dir: str, schema: StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream over Parquet files arriving in ``source_dir``, oldest file first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def batch_path(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch={batch_id:09d}"


def write_batch(df: DataFrame, base: str, batch_id: int) -> str:
    """Write one micro-batch's rows as a new attempt of that batch; returns its folder."""
    path = attempt_path(batch_path(base, batch_id))
    df.write.mode("errorifexists").parquet(path)
    return path


def committed_batches(spark: SparkSession, base: str, after: int = -1) -> dict[int, str]:
    """Batch id to the folder of its newest committed attempt, for batches above ``after``."""
    found = {}
    for name in list_dirs(spark, base):
        if name.startswith("batch=") and int(name[6:]) > after:
            path = latest_attempt(spark, f"{base.rstrip('/')}/{name}")
            if path is not None:
                found[int(name[6:])] = path
    return found


def newest_batch(spark: SparkSession, base: str, upto: int | None = None) -> tuple[int, str] | None:
    """The newest committed batch (not above ``upto``) and its folder; older folders are not opened."""
    for name in reversed(list_dirs(spark, base)):
        if name.startswith("batch=") and (upto is None or int(name[6:]) <= upto):
            path = latest_attempt(spark, f"{base.rstrip('/')}/{name}")
            if path is not None:
                return int(name[6:]), path
    return None


def read_batches(spark: SparkSession, base: str, schema: StructType) -> DataFrame:
    """Rows of every committed batch under ``base`` (an empty DataFrame when there are none)."""
    paths = list(committed_batches(spark, base).values())
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())


class BatchState:
    """State of a streaming job kept as one table version per micro-batch.

    Batch ``k`` reads the newest state written by a batch before ``k`` and
    writes the state of ``k``. Re-running batch ``k`` reads the same
    predecessor and commits a newer attempt of ``k``, so a restart never
    applies a batch twice.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def before(self, batch_id: int) -> DataFrame:
        """State as left by the newest batch before ``batch_id`` (empty at the start)."""
        newest = newest_batch(self.spark, self.path, batch_id - 1)
        if newest is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(newest[1])

    def latest(self) -> DataFrame:
        return self.before(1 << 62)

    def write(self, batch_id: int, state: DataFrame) -> None:
        write_batch(state, self.path, batch_id)


def start(writer: DataStreamWriter, available_now: bool = True,
          interval: str = "1 minute") -> StreamingQuery:
    """Start a query: process what has arrived and stop, or keep running every ``interval``."""
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=interval).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


class PartialTable:
    """Per-batch partial aggregates with periodic compaction.

    Each micro-batch commits its partial rows under ``batches/``. Every
    ``compact_every`` batches the newest snapshot and the batches after it
    are merged (``merge``: the aggregate that combines partials, grouped by
    ``keys``) into a snapshot under ``compacted/`` covering every batch up to
    that one. Readers take the newest committed snapshot plus the batches
    after it, so the number of folders read stays bounded however long the
    stream runs. A retried batch recompacts the same content into a newer
    attempt.
    """

    def __init__(self, spark: SparkSession, base: str, schema: StructType, keys: list[str],
                 merge: list, compact_every: int = 10):
        self.spark = spark
        self.base = base.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.merge = merge
        self.compact_every = compact_every

    def _read(self, upto: int | None = None) -> DataFrame:
        snapshot = newest_batch(self.spark, f"{self.base}/compacted", upto)
        covered = snapshot[0] if snapshot else -1
        batches = committed_batches(self.spark, f"{self.base}/batches", covered)
        paths = ([snapshot[1]] if snapshot else []) + [p for k, p in batches.items() if upto is None or k <= upto]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths).select(*self.schema.fieldNames())

    def write(self, partial: DataFrame, batch_id: int) -> None:
        write_batch(partial, f"{self.base}/batches", batch_id)
        if self.compact_every and batch_id % self.compact_every == self.compact_every - 1:
            merged = self._read(upto=batch_id).groupBy(*self.keys).agg(*self.merge)
            write_batch(merged.select(*self.schema.fieldNames()), f"{self.base}/compacted", batch_id)

    def read(self) -> DataFrame:
        """All committed partial rows (snapshot plus newer batches), not yet combined."""
        return self._read()
