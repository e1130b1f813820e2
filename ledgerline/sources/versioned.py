"""Tables stored as immutable, committed folders that are never overwritten.

Every write goes to a folder that did not exist before; Spark's output
committer writes ``_SUCCESS`` only when the whole write has committed, so a
folder without it (a stopped run) is ignored by readers and left in place.
Replacing a table, a batch's output or a month of statements means committing
a newer folder that readers prefer; earlier ones stay.

* :class:`VersionedTable` numbers whole-table versions ``v000001``, ``v000002``...
* :func:`attempt_path` / :func:`latest_attempt` name repeated attempts of the
  same unit of work (a micro-batch, a statement run) so that a retry is a new
  folder and readers take the newest committed attempt.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm, hpath


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, _, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write into ``path`` finished (its ``_SUCCESS`` marker exists)."""
    fs, jvm, root = _fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(root, "_SUCCESS")))


def attempt_path(base: str) -> str:
    """A new, never-used folder for one attempt; names sort by start time."""
    return f"{base.rstrip('/')}/attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_attempt(spark: SparkSession, base: str) -> str | None:
    """The newest committed attempt folder under ``base``, or None."""
    names = [n for n in list_dirs(spark, base) if n.startswith("attempt=")]
    for name in reversed(names):
        path = f"{base.rstrip('/')}/{name}"
        if is_committed(spark, path):
            return path
    return None


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder with all it holds. Only for folders that the same run made."""
    fs, _, root = _fs(spark, path)
    fs.delete(root, True)


class VersionedTable:
    """A table whose versions are complete, numbered folders under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _numbers(self) -> list[tuple[int, str]]:
        found = []
        for name in list_dirs(self.spark, self.path):
            if name.startswith("v") and name[1:].isdigit():
                found.append((int(name[1:]), name))
        return sorted(found)

    def versions(self) -> list[int]:
        """Committed version numbers, oldest first."""
        return [n for n, name in self._numbers()
                if is_committed(self.spark, f"{self.path}/{name}")]

    def version_path(self, number: int) -> str:
        return f"{self.path}/v{number:06d}"

    def current(self) -> DataFrame | None:
        """The latest committed version, or None when nothing was committed."""
        found = self.versions()
        return self.spark.read.parquet(self.version_path(found[-1])) if found else None

    def commit(self, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as a new version (numbered past every existing folder) and read it back."""
        numbers = self._numbers()
        target = self.version_path((numbers[-1][0] if numbers else 0) + 1)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)


class PartitionedStore:
    """A table kept in numbered partitions (column PART), each replaced as a whole.

    A write is one new folder with the partitions it replaces. Readers take
    every partition from the newest committed folder that has it, so
    partitions that a write does not touch keep their files.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None, parts: int | None = None):
        """With ``schema`` (the columns and PART) no file has to be opened to find it, and with ``parts``,
        the number of partitions there can be, old folders need not be listed."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.parts = parts

    def partitions(self) -> dict[int, str]:
        """Partition number to the folder that holds it."""
        newest: dict[int, str] = {}
        for run in reversed(list_dirs(self.spark, self.path)):
            if len(newest) == self.parts:
                break
            if is_committed(self.spark, f"{self.path}/{run}"):
                newest = {int(name[5:]): f"{self.path}/{run}/{name}"
                          for name in list_dirs(self.spark, f"{self.path}/{run}") if name.startswith("PART=")} | newest
        return newest

    def read(self, only: list[int] | None = None) -> DataFrame | None:
        """The rows of some or all partitions, or None when there are none yet."""
        found = [path for part, path in self.partitions().items() if only is None or part in only]
        reader = self.spark.read.option("basePath", self.path)
        return (reader.schema(self.schema) if self.schema else reader).parquet(*found).drop("attempt") if found else None

    def current(self) -> DataFrame | None:
        rows = self.read()
        return None if rows is None else rows.drop("PART")

    def replace(self, rows: DataFrame) -> None:
        """Replace the partitions that ``rows`` has (column PART)."""
        rows.hint("rebalance", "PART").write.partitionBy("PART").parquet(attempt_path(self.path))
