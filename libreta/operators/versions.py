"""Operators over versioned sheet rows.

Every daily extract appends the rows it found new or changed, so a sheet
row (``workbook``, ``row_no``) has one or more versions. The *current*
version is the one with the greatest ``extracted_at``; rows sharing the key
and ``extracted_at`` are exact copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from libreta.functions import has_text, utc_date
from libreta.sources.tabs import VERSION_KEY, VERSION_ORDER


def current_versions(df: DataFrame, key: Sequence[str] = VERSION_KEY,
                     order: str = VERSION_ORDER) -> DataFrame:
    """The latest version of every sheet row, exact repeats counted once.

    A first-row-per-key window keyed by the sheet row. Catalyst prunes the
    columns that later steps do not use out of the shuffle. The shuffle is
    keyed by (workbook, row_no), so one large workbook still spreads over
    many tasks, and it comes before any sort: most rows have one version, so
    picking within each input split first would drop little and would hold a
    whole decompressed split in a task's memory. Rows that tie on
    ``extracted_at`` are exact copies, so the pick is deterministic.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order).desc())
    return (df.repartition(*key).withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def is_cleared(cells: Sequence[str]) -> Column:
    """True when every text cell of the row is '' (a NULL cell counts as blank)."""
    return F.concat_ws("", *[F.col(c) for c in cells]) == ""


def all_blank(cells: Sequence[str]) -> Column:
    """True when no text cell holds a character outside whitespace."""
    return ~has_text(F.concat_ws("", *[F.col(c) for c in cells]))


def distinct_versions(df: DataFrame, key: Sequence[str] = VERSION_KEY,
                      order: str = VERSION_ORDER) -> DataFrame:
    """One row per (sheet row, extracted_at): exact repeats collapsed."""
    return df.dropDuplicates([*key, order])


def as_of_versions(df: DataFrame, as_of_date: Column, key: Sequence[str] = VERSION_KEY,
                   order: str = VERSION_ORDER) -> DataFrame:
    """Current versions as a snapshot taken at the end of a UTC day would see them."""
    return current_versions(df.filter(utc_date(order) <= as_of_date), key, order)
