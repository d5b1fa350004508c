"""Declarative data tests: each returns the offending rows, empty on a pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL; '' passes."""
    return df.filter(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Each value outside ``values`` with its row count; NULL passes."""
    c = F.col(column)
    return (df.filter(c.isNotNull() & ~c.isin(list(values)))
            .groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("n_records")))


def failing_rows_not_null(df: DataFrame, column: str) -> DataFrame:
    """The row count of :func:`check_not_null` as a one-row frame."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("n_failures"))


def failing_rows_accepted(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """The failing row count of :func:`check_accepted_values` as a one-row frame."""
    c = F.col(column)
    return df.agg(F.count_if(c.isNotNull() & ~c.isin(list(values))).alias("n_failures"))
