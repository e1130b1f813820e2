"""Session helpers: a sensible default session and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "ledgerline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time and adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Reads the session's checkpoint directory (set through
    ``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``). Jobs that
    stage tables, checkpoints or models write below it, so every executor and
    a restarted driver can see them. Where none is set, a folder in the
    session's warehouse (``spark.sql.warehouse.dir``) is used, which executors
    share as well.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(named or f"{warehouse}/_checkpoints")
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder below the checkpoint directory for one job's tables.

    With ``fresh`` the folder name carries a random suffix so that each run
    writes its own copy and never overwrites a path it is reading.
    """
    base = f"{checkpoint_dir(spark)}/{name}"
    return f"{base}-{uuid.uuid4().hex[:12]}" if fresh else base


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, with its lineage cut."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
