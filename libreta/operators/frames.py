"""Column-level frame operators: key filter, rename, tag, conform and union."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def require_key(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose raw key cell is neither NULL nor ''; whitespace passes."""
    c = F.col(column)
    return df.filter(c.isNotNull() & (c != ""))


def rename_columns(df: DataFrame, mapping: Iterable[tuple[str, str]]) -> DataFrame:
    """Select source columns, in order, under new names."""
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping])


def tag_source(df: DataFrame, column: str, value: str) -> DataFrame:
    """Add a constant discriminator as the first column."""
    return df.select(F.lit(value).alias(column), "*")


def conform(df: DataFrame, schema: StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Order columns as ``schema`` and fill the ones the frame lacks with typed NULLs.

    Columns named in ``keep`` follow unchanged, after the schema's.
    """
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ], *keep)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name: duplicates stay, order is unspecified."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
