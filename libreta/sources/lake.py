"""Lake storage: versioned Parquet tables committed through an append-only log.

A stored table lives under ``<root>/<name>/``. Every write goes to a fresh
folder ``<root>/<name>/v=<version>/`` and only then appends one record to
``<root>/<name>/_commits/``; readers resolve the table through the newest
record. So a rerun replaces what readers see without deleting anything, a
write that fails part way leaves readers on the previous complete version,
and the library never removes a path it was given. Old versions are left
for the storage's lifecycle rules to expire.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from libreta.session import shared_dir

COMMITS = "_commits"


def lake_root(spark: SparkSession, label: str = "lake") -> str:
    """A folder for stored tables under the session's shared checkpoint folder.

    Falls back to the session's warehouse folder when no checkpoint folder
    is configured.
    """
    base = shared_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/libreta-{label}"


def new_version() -> str:
    """A sortable, unique version tag: UTC time to the microsecond plus a random suffix."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def append_commit(spark: SparkSession, root: str, name: str, version: str,
                  extra: dict | None = None) -> None:
    """Add a record to the commit log of ``name``; what it names becomes visible to readers."""
    record = {"version": version, "committed_at": dt.datetime.now(dt.timezone.utc).isoformat()}
    record.update(extra or {})
    cols = sorted(record)
    (spark.createDataFrame([tuple(str(record[c]) for c in cols)], cols).coalesce(1)
     .write.mode("append").json(f"{table_path(root, name)}/{COMMITS}"))


def write_version(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None,
                  version: str | None = None, extra: dict | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` and commit it; returns the version.

    ``extra`` is stored with the commit record (for example the last input
    day a version covers, so a restarted job knows where to resume).
    """
    version = version or new_version()
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table_path(root, name)}/v={version}")
    append_commit(df.sparkSession, root, name, version, extra)
    return version


def latest_commit(spark: SparkSession, root: str, name: str,
                  fields: tuple[str, ...] = (), before_epoch: int | None = None) -> dict | None:
    """The newest commit record of ``name`` (version plus ``fields``), or None.

    ``before_epoch`` leaves out what a stream committed in that micro-batch or later.
    """
    schema = ", ".join(f"{f} string" for f in dict.fromkeys(("version", "committed_at", "epoch", *fields)))
    try:
        log = spark.read.schema(schema).json(f"{table_path(root, name)}/{COMMITS}")
        if before_epoch is not None:
            log = log.filter(F.col("epoch").cast("bigint") < before_epoch)
        rows = log.orderBy(F.col("version").desc()).limit(1).collect()
    except AnalysisException:  # no commit log yet
        return None
    return rows[0].asDict() if rows else None


def committed_version(spark: SparkSession, root: str, name: str) -> str | None:
    """The newest committed version of ``name``, or None before the first commit."""
    record = latest_commit(spark, root, name)
    return record["version"] if record else None


def committed_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """All committed versions of ``name``, oldest first, for tables whose versions add up."""
    try:
        log = spark.read.schema("version string").json(f"{table_path(root, name)}/{COMMITS}")
        return [r["version"] for r in log.orderBy("version").collect()]
    except AnalysisException:  # no commit log yet
        return []


def read_version(spark: SparkSession, root: str, name: str, version: str,
                 schema: StructType | None = None) -> DataFrame:
    """One version of table ``name``; a partitioned one without rows can only be read with its ``schema``."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{table_path(root, name)}/v={version}")


def read_committed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` as of its newest commit."""
    version = committed_version(spark, root, name)
    if version is None:
        raise FileNotFoundError(f"table {name!r} has no committed version under {root}")
    return read_version(spark, root, name, version)


def store_table(df: DataFrame, root: str, name: str,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write and commit a stored table, then return it as read back from storage."""
    version = write_version(df, root, name, partition_by)
    return read_version(df.sparkSession, root, name, version)


def write_text_file(spark: SparkSession, path: str, value: str) -> None:
    """Write one plain text file in a single step: readers see the old content or the new."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    files = jvm.org.apache.hadoop.fs
    target, fresh = files.Path(path), files.Path(f"{path}.{uuid.uuid4().hex}")
    out = target.getFileSystem(conf).create(fresh, False)
    out.write(bytearray(value.encode()))
    out.close()
    overwrite = spark.sparkContext._gateway.new_array(getattr(files, "Options$Rename"), 1)
    overwrite[0] = getattr(files, "Options$Rename").OVERWRITE
    files.FileContext.getFileContext(files.Path(path).getFileSystem(conf).getUri(), conf).rename(
        fresh, target, overwrite)


def materialize(df: DataFrame, name: str, kind: str = "view", root: str | None = None) -> DataFrame:
    """Expose a model to SQL: a temp view, or a stored table registered as a view."""
    if kind == "table":
        if root is None:
            raise ValueError("a stored table needs a root folder")
        df = store_table(df, root, name)
    elif kind != "view":
        raise ValueError(f"unknown kind {kind!r}")
    df.createOrReplaceTempView(name)
    return df
