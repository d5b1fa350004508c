"""Session helpers: sensible defaults and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "libreta",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with AQE on, UTC wall clock and no web UI.

    On a cluster, pass the cluster's master and a shuffle partition count
    sized so one partition holds roughly 128-256 MB of shuffled data.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when unset."""
    current = shared_dir(spark)
    if current is None:
        current = fallback
        spark.conf.set(CHECKPOINT_CONF, current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def scratch_root(spark: SparkSession, fallback: str, label: str = "work") -> str:
    """A fresh folder under the shared checkpoint folder for this run's tables."""
    base = ensure_checkpoint_dir(spark, fallback)
    return f"{base.rstrip('/')}/libreta-{label}-{uuid.uuid4().hex[:12]}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder, taken from the session.

    Uses the context's folder, else the ``spark.checkpoint.dir`` setting,
    else a folder under the session's warehouse, which on a cluster is
    shared storage; only the last case sets anything.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = shared_dir(spark)
    if folder is None:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        folder = f"{warehouse.rstrip('/')}/libreta-checkpoints"
    sc.setCheckpointDir(folder)
    return folder
