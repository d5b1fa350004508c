"""Join helpers: size-checked broadcasts and month buckets for range joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A side with at most this many rows is broadcast; anything larger is left
# to Spark's shuffle join. Lookup tables here are a handful of rows.
BROADCAST_MAX_ROWS = 100_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap on a
    stored lookup table or a cached frame; beyond the bound the frame is
    returned unchanged and Spark plans a shuffle join. Use it for stored
    lookups only: for a small aggregate derived inside the same plan, the
    count would recompute its lineage, and adaptive execution already
    broadcasts such a side from its measured shuffle size at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def month_span(start: Column, end: Column) -> Column:
    """First days of every month from ``start``'s to ``end``'s; empty when end < start."""
    lo, hi = F.trunc(start, "month"), F.trunc(end, "month")
    return F.when(hi >= lo, F.sequence(lo, hi, F.expr("interval 1 month"))) \
        .otherwise(F.array().cast("array<date>"))
