"""Connected components of a links table, and reliable cuts of a plan's lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libreta.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Compute once and keep the rows in the shared checkpoint folder, safe from lost executors.

    The rows are a Parquet table of their own, so plans that build on it start afresh.
    """
    folder = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/stored-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one edge, to a node that has none itself."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("own"), F.lit(0).alias("end")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("own"), F.lit(1).alias("end")))
    loose = ends.groupBy("node").agg(F.sum("own").alias("own"), F.max("end").alias("end")).where("own + end > 1 and own > 0")
    return loose.agg(F.count("*").alias("n")).first().n == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``links`` (left, right); the component is its least node.

    Alternates two steps until every node points at its component: each node links its larger
    neighbours, then its smaller ones, to the least node it knows. Paths shrink by half or more
    in each turn, and every step is an aggregation and a join, so a node with many links isn't
    gathered in one place.
    """
    edges = stored(links.where("left <> right").select(
        F.greatest("left", "right").alias("u"), F.least("left", "right").alias("v")).distinct())
    while not _settled(edges):
        back = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
        least = edges.unionByName(back).groupBy("u").agg(F.min("v").alias("m"))
        large = stored(back.join(least, "u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        small = large.join(large.groupBy("u").agg(F.min("v").alias("m")), "u")
        edges = stored(small.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
                       .where("u <> v").distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
