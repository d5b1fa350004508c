"""Raw landed tables written from sheet grids, committed per workbook.

A raw table lives under ``<raw_root>/<slug>/`` with one folder per landing
run. Its
``_landings/`` log records, per run, the workbooks whose tab landed
successfully. A reader takes, for each workbook, the newest logged
landing, so failed tabs keep their previous data, an empty good tab reads
as empty, and nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDINGS = "_landings"


def landing_version() -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def commit_landing(workbooks: DataFrame, path: str, version: str) -> None:
    """Record that ``workbooks`` landed in ``version``; written after the data."""
    (workbooks.select("workbook", F.lit(version).alias("landing"))
     .write.mode("append").parquet(f"{path.rstrip('/')}/{LANDINGS}"))


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """The current raw rows: per workbook, the rows of its newest committed landing."""
    log = spark.read.parquet(f"{path.rstrip('/')}/{LANDINGS}")
    newest = log.groupBy("workbook").agg(F.max("landing").alias("landing"))
    data = spark.read.option("mergeSchema", "true").parquet(path)
    return data.join(newest, ["workbook", "landing"], "left_semi").drop("landing")
