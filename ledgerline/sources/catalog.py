"""Publishing DataFrames as named tables of the session catalog.

Each publish writes the table's rows as a new committed version folder and
points the catalog table at it. A table that exists, managed or external, is
never dropped for that: its location changes, so readers always find it and no
earlier data is deleted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from .versioned import VersionedTable


def _point_at(spark: SparkSession, name: str, path: str, df: DataFrame, partition_by: Sequence[str]) -> None:
    """Let catalog table ``name`` read the files in ``path``; create it, with the columns of ``df``, when absent."""
    partitioned = bool(partition_by)
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
        parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partitioned else ""
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet{parts} LOCATION '{path}'")
        if partitioned:
            spark.catalog.recoverPartitions(name)
        return
    known = {c.lower() for c in spark.table(name).columns}
    added = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name.lower() not in known]
    if added:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(added)})")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    if partitioned:
        # Known partitions move to the new folder; then those it lacks go and new ones are added.
        for row in spark.sql(f"SHOW PARTITIONS {name}").collect():
            column, value = row[0].split("=", 1)
            spec = "null" if value == "__HIVE_DEFAULT_PARTITION__" else f"'{value}'"
            spark.sql(f"ALTER TABLE {name} PARTITION ({column} = {spec}) SET LOCATION '{path}/{row[0]}'")
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)


def publish(spark: SparkSession, namespace: str, tables: Mapping[str, DataFrame], location: str,
            partition_by: Mapping[str, Sequence[str]] | None = None) -> dict[str, int]:
    """Create ``namespace`` if absent and replace each named table; count each back.

    ``location`` holds the namespace and the tables' version folders (shared
    storage on a cluster); ``partition_by`` gives partition columns per table.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}'")
    counts = {}
    for name, df in tables.items():
        parts = list((partition_by or {}).get(name) or [])
        store = VersionedTable(spark, f"{location}/{name}")
        store.commit(df, partition_by=parts or None)
        table = f"{namespace}.{name}"
        _point_at(spark, table, store.version_path(store.versions()[-1]), df, parts)
        counts[name] = spark.table(table).count()
    return counts
