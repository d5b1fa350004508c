"""Surrogate keys for the members of a dimension, kept from run to run.

A registry stores every member ever seen with its key. A run adds only the members it lacks, with
the numbers after the greatest key, so given keys never change. New members are numbered within
their tasks and shifted by the sizes of the tasks before, which needs no global sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libreta.sources import lake

# monotonically_increasing_id puts the task's number above the row's 33 bits
ROW_BITS = 33


def _same(a: DataFrame, b: DataFrame, members: Sequence[str]):
    return reduce(lambda x, y: x & y, (a[c].eqNullSafe(b[c]) for c in members))


def registered_keys(df: DataFrame, members: Sequence[str], key: str, root: str, name: str) -> DataFrame:
    """``members, key`` of all members in ``df`` and of earlier runs, from registry ``name`` under ``root``.

    Texts are compared verbatim; NULL is a member like any other.
    """
    spark = df.sparkSession
    known = _registry(df, members, key, root, name)
    current = df.select(*members).distinct()
    fresh = current if known is None else current.join(known, _same(current, known, members), "left_anti")
    version = lake.new_version()
    staged = f"{lake.table_path(root, name)}/new={version}"
    fresh.withColumn("_id", F.monotonically_increasing_id()).write.parquet(staged)  # ids are fixed once stored
    fresh = spark.read.parquet(staged).withColumn("_task", F.shiftright("_id", ROW_BITS))
    sizes = fresh.groupBy("_task").agg(F.count(F.lit(1)).alias("n")).orderBy("_task").collect()
    if not sizes and known is not None:
        return known
    last = None if known is None else known.agg(F.max(key)).first()[0]
    begin, begins = (last or 0) + 1, []
    for task in sizes:
        begins.append((task["_task"], begin))
        begin += task["n"]
    offsets = F.broadcast(spark.createDataFrame(begins, "_task long, _begin long"))  # one row a task
    row = F.col("_id").bitwiseAND((1 << ROW_BITS) - 1)
    numbered = fresh.join(offsets, "_task").select(*members, (F.col("_begin") + row).alias(key))
    lake.write_version(numbered, root, name)
    return _registry(df, members, key, root, name)


def _registry(df: DataFrame, members: Sequence[str], key: str, root: str, name: str) -> DataFrame | None:
    spark = df.sparkSession
    versions = lake.committed_versions(spark, root, name)
    if not versions:
        return None
    base = lake.table_path(root, name)
    return spark.read.parquet(*[f"{base}/v={v}" for v in versions]).select(*members, key)
