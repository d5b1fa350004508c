"""Incremental upserts of versioned rows into stored tables, resumable by day.

A stored table keeps every version it was given, and readers see the
latest version of every key -- deleted rows included as tombstones, so a
late replay of an older version can never resurrect or overwrite a newer
one. Merging is therefore "keep the greatest ``extracted_at`` per key",
which is associative, commutative and idempotent.

Storage is merge-on-read: each commit appends only its own days' versions
as a delta, so a daily run writes and shuffles one day of data, not the
whole table. Every ``compact_every`` deltas, a compaction writes a new base
holding only the latest version per key. Readers take the newest base and
the deltas committed after it, and pick the latest version per key (one
shuffle, then a sort of each task's share). Commit records carry the last
extract day covered, so a restarted run resumes after it, and a day merged
twice changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from libreta.functions import utc_date
from libreta.operators.versions import current_versions
from libreta.sources import lake

THROUGH_DAY = "through_day"
KIND = "kind"


def merge_latest(state: DataFrame | None, batch: DataFrame, key: Sequence[str],
                 order: str = "extracted_at") -> DataFrame:
    """Latest version per key over a stored state and a new batch."""
    both = batch if state is None else state.unionByName(batch)
    return current_versions(both, key, order)


def _records(spark: SparkSession, root: str, name: str, before_epoch: int | None = None) -> list[dict]:
    """The table's commit records in commit order (one small row per commit).

    ``before_epoch`` leaves out what a stream committed in that micro-batch or later.
    """
    schema = f"version string, committed_at string, epoch string, {THROUGH_DAY} string, {KIND} string"
    try:
        log = spark.read.schema(schema).json(f"{lake.table_path(root, name)}/{lake.COMMITS}")
        rows = log.orderBy("version").collect()
    except AnalysisException:  # nothing committed yet
        return []
    return [r.asDict() for r in rows if before_epoch is None or int(r["epoch"]) < before_epoch]


def committed_day(spark: SparkSession, root: str, name: str) -> dt.date | None:
    """The last extract day committed into stored table ``name``."""
    days = [r[THROUGH_DAY] for r in _records(spark, root, name) if r.get(THROUGH_DAY)]
    return dt.date.fromisoformat(max(days)) if days else None


def _live_versions(records: list[dict]) -> tuple[list[str], int]:
    """Versions readers combine (newest base, then later deltas) and the count of deltas."""
    base_at = max((i for i, r in enumerate(records) if r.get(KIND) == "base"), default=-1)
    picked = records[base_at:] if base_at >= 0 else records
    versions = [r["version"] for r in picked if r.get(KIND) in ("base", "delta")]
    return versions, sum(1 for r in picked if r.get(KIND) == "delta")


def read_latest(spark: SparkSession, root: str, name: str, key: Sequence[str],
                order: str = "extracted_at", before_epoch: int | None = None) -> DataFrame | None:
    """The latest version of every key stored in ``name``, or None before any commit."""
    versions, _ = _live_versions(_records(spark, root, name, before_epoch))
    if not versions:
        return None
    base = lake.table_path(root, name)
    stored = spark.read.parquet(*[f"{base}/v={v}" for v in versions])
    return current_versions(stored, key, order)


def extract_days(source: DataFrame, order: str = "extracted_at") -> list[dt.date]:
    """Distinct UTC extract days of a source; one row per day reaches the driver."""
    days = source.select(utc_date(order).alias("d")).distinct().orderBy("d").collect()
    return [r["d"] for r in days]


def extracted_between(source: DataFrame, first: dt.date, last: dt.date,
                      order: str = "extracted_at") -> DataFrame:
    """Rows extracted on the UTC days ``first`` to ``last``; plain bounds, so scans can skip the rest."""
    begin, end = (F.lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc))
                  for day in (first, last + dt.timedelta(days=1)))
    return source.filter((F.col(order) >= begin) & (F.col(order) < end))


def chunks(days: list[dt.date], size: int) -> list[list[dt.date]]:
    return [days[i:i + size] for i in range(0, len(days), size)]


def merge_by_day(spark: SparkSession, sources: dict[str, DataFrame], root: str,
                 to_state: Callable[[str, DataFrame], DataFrame], key: Sequence[str],
                 until: dt.date, days_per_commit: int = 1, order: str = "extracted_at",
                 compact_every: int = 30) -> dict[str, DataFrame]:
    """Merge every not-yet-committed extract day up to ``until`` into the stored tables.

    ``sources`` maps a table name to its source rows; ``to_state(name,
    rows)`` turns one batch of source rows into stored rows (``order``
    kept). Days are merged in order, ``days_per_commit`` whole days per
    commit (the nightly run uses one); each commit appends only those days'
    rows. Returns the latest version per key of each table.
    """
    out = {}
    for name, source in sources.items():
        done = committed_day(spark, root, name)
        pending = [d for d in extract_days(source, order)
                   if d <= until and (done is None or d > done)]
        for group in chunks(pending, max(1, days_per_commit)):
            lo, hi = group[0], group[-1]
            batch = to_state(name, extracted_between(source, lo, hi, order))
            lake.write_version(batch, root, name, extra={THROUGH_DAY: hi.isoformat(),
                                                          KIND: "delta"})
            _, deltas = _live_versions(_records(spark, root, name))
            if deltas >= compact_every:
                compacted = read_latest(spark, root, name, key, order)
                lake.write_version(compacted, root, name, extra={THROUGH_DAY: hi.isoformat(),
                                                                 KIND: "base"})
        latest = read_latest(spark, root, name, key, order)
        out[name] = latest if latest is not None else to_state(name, source.limit(0))
    return out


def append_and_compact(batch: DataFrame, root: str, name: str, key: Sequence[str],
                       extra: dict, order: str = "extracted_at",
                       compact_every: int = 30) -> DataFrame:
    """Append ``batch`` as a delta of ``name``, compact when due, return the latest versions."""
    spark = batch.sparkSession
    lake.write_version(batch, root, name, extra={**extra, KIND: "delta"})
    _, deltas = _live_versions(_records(spark, root, name))
    if deltas >= compact_every:
        compacted = read_latest(spark, root, name, key, order)
        lake.write_version(compacted, root, name, extra={**extra, KIND: "base"})
    return read_latest(spark, root, name, key, order)
