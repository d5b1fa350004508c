"""Daily full snapshots, partitioned by run date and kept for a few days.

A snapshot for run date ``D`` is written to a fresh folder
``<root>/run_date=D/v=<version>/`` and then committed by appending
``(run_date, version, schema)`` to ``<root>/_commits/``. Readers take, per run
date, the newest committed version, so a rerun for ``D`` replaces only
``D`` -- even when the new snapshot is empty -- and nothing is deleted.
Reads return only run dates inside the retention window
``as_of - keep_days < run_date <= as_of``; older folders are left for the
storage's lifecycle rules.
"""

from __future__ import annotations

import datetime as dt
import functools
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from libreta.sources.lake import new_version

COMMITS = "_commits"


def write_snapshot(df: DataFrame, root: str, run_date: str | dt.date,
                   partition_by: list[str] | None = None) -> str:
    """Write one run date's full snapshot and commit it; returns the version."""
    version = new_version()
    day = str(run_date)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root.rstrip('/')}/run_date={day}/v={version}")
    spark = df.sparkSession
    (spark.createDataFrame([(day, version, df.schema.json())],
                           "run_date string, version string, schema string")
     .write.mode("append").parquet(f"{root.rstrip('/')}/{COMMITS}"))
    return version


def committed_snapshots(spark: SparkSession, root: str, as_of: str | dt.date,
                        keep_days: int) -> list[tuple[str, str, StructType]]:
    """(run_date, version, schema) of the newest commit of every retained run date."""
    log = spark.read.parquet(f"{root.rstrip('/')}/{COMMITS}")
    day = F.col("run_date").cast("date")
    as_of_day = F.lit(str(as_of)).cast("date")
    window = (day > F.date_sub(as_of_day, keep_days)) & (day <= as_of_day)
    newest = log.filter(window).groupBy("run_date").agg(F.max(F.struct("version", "schema")).alias("c"))
    return [(r["run_date"], r["c"]["version"], StructType.fromJson(json.loads(r["c"]["schema"])))
            for r in newest.orderBy("run_date").collect()]


def read_snapshots(spark: SparkSession, root: str, as_of: str | dt.date,
                   keep_days: int = 3) -> DataFrame:
    """All retained snapshots with their ``run_date``, newest version of each."""
    picked = committed_snapshots(spark, root, as_of, keep_days)
    if not picked:
        raise FileNotFoundError(f"no snapshot committed under {root} for {as_of}")
    base = root.rstrip("/")
    days = [spark.read.schema(schema).parquet(f"{base}/run_date={day}/v={version}")
            .withColumn("run_date", F.lit(day).cast("date")) for day, version, schema in picked]
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), days)
