"""Stored tables: reruns replace instead of adding, restarts resume, failed publishes are invisible."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from libreta import jobs
from libreta.plans import pipeline, staging
from libreta.sources import lake, snapshots
from libreta.sources.tabs import ALL_TABS, TATTOOS, read_tab
from tests.helpers import assert_same_rows, spark_rows


def test_partitioned_ledgers_rerun_and_prune(spark, small, tmp_path):
    root = str(tmp_path / "ledgers")
    first = jobs.write_partitioned_ledgers(spark, small, root)
    again = jobs.write_partitioned_ledgers(spark, small, root)
    assert again.count() == first.count() == jobs.sales_ledger(spark, small).count()
    stored = lake.read_committed(spark, root, "sales_ledger")
    plan = stored.filter((F.col("year") == 2024) & (F.col("month") == 3))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan


def test_incremental_merge_restarts_and_is_idempotent(spark, small, tmp_path):
    root = str(tmp_path / "inc")
    partial = jobs.incremental_ledger_merge(spark, small, until="2022-12-31", root=root,
                                            days_per_commit=200)
    assert partial.count() <= jobs.sales_ledger(spark, small).count()
    full = jobs.incremental_ledger_merge(spark, small, root=root, days_per_commit=200)
    again = jobs.incremental_ledger_merge(spark, small, root=root, days_per_commit=200)
    expected = spark_rows(jobs.sales_ledger(spark, small))
    assert_same_rows(spark_rows(full), expected)
    assert_same_rows(spark_rows(again), expected)


def test_tattoo_merge_replay_changes_nothing(spark, small, tmp_path):
    root = str(tmp_path / "cur")
    first = jobs.merge_tattoo_extracts(spark, small, root=root, days_per_commit=500)
    replay = jobs.merge_tattoo_extracts(spark, small, root=root, days_per_commit=500)
    assert sorted(first.collect()) == sorted(replay.collect())


def test_failed_publish_keeps_previous_version(spark, small, tmp_path):
    root = str(tmp_path / "serving")
    good = {"fct_revenue": jobs.build_fct_revenue(spark, small)}
    pipeline.publish_serving(good, root, "2026-07-30T07:00:00Z")
    # A mart whose computation fails while it is being written.
    broken = spark.createDataFrame([("x",)], "v string").select(
        F.raise_error(F.lit("boom")).alias("v"))
    with pytest.raises(Exception):
        pipeline.publish_serving({"fct_revenue": good["fct_revenue"], "bad": broken}, root,
                                 "2026-07-31T07:00:00Z")
    assert pipeline.serving_run_ts(spark, root) == "2026-07-30T07:00:00Z"
    assert pipeline.read_serving(spark, root, "fct_revenue").count() == \
        good["fct_revenue"].count()


def test_failed_repeat_of_a_publish_changes_no_mart(spark, tmp_path):
    root, run_ts = str(tmp_path / "serving"), "2026-07-31T07:00:00Z"
    pipeline.publish_serving({"a": spark.range(1), "b": spark.range(1)}, root, run_ts)
    broken = spark.range(1).select(F.raise_error(F.lit("boom")).cast("long").alias("id"))
    with pytest.raises(Exception):
        pipeline.publish_serving({"a": spark.range(2), "b": broken}, root, run_ts)
    assert [pipeline.read_serving(spark, root, m).count() for m in "ab"] == [1, 1]
    pipeline.publish_serving({"a": spark.range(3), "b": spark.range(3)}, root, run_ts)
    assert [pipeline.read_serving(spark, root, m).count() for m in "ab"] == [3, 3]
    assert (tmp_path / "serving" / "last_updated.txt").read_text() == run_ts


def test_extract_days_reach_the_scan(spark, small, capsys):
    from libreta.operators.merge import extracted_between
    tab = spark.read.parquet(f"{small}/tattoo_tab.parquet")
    day = tab.select(F.to_date(F.min("extracted_at"))).first()[0]
    rows = extracted_between(tab, day, day)
    assert rows.count() == tab.filter(F.to_date("extracted_at") == F.lit(day)).count() > 0
    rows.explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(extracted_at" in plan and "LessThan(extracted_at" in plan


def _split_by_year(spark, tables, folder, spec):
    """Write a tab as one Parquet file per extract year, to arrive as separate files."""
    tab = read_tab(spark, tables, spec)
    years = sorted(r[0] for r in tab.select(F.year("extracted_at")).distinct().collect())
    paths = []
    for y in years:
        path = os.path.join(folder, f"{spec.tab}-{y}")
        tab.filter(F.year("extracted_at") == y).coalesce(1).write.parquet(path)
        paths.append((y, path))
    return paths


def test_materialize_as_view_and_stored_table(spark, small, tmp_path):
    fct = jobs.build_fct_revenue(spark, small)
    lake.materialize(fct, "fct_revenue_view")
    assert spark.table("fct_revenue_view").count() == fct.count()
    stored = lake.materialize(fct, "fct_revenue_stored", kind="table", root=str(tmp_path))
    assert stored.count() == fct.count()
    assert lake.read_committed(spark, str(tmp_path), "fct_revenue_stored").count() == fct.count()


def test_merge_on_read_compaction_keeps_latest_versions(spark, small, tmp_path):
    from libreta.operators.merge import merge_by_day
    from libreta.operators.versions import current_versions
    from libreta.sources.tabs import TATTOOS
    tab = read_tab(spark, small, TATTOOS)
    root = str(tmp_path / "mor")
    out = merge_by_day(spark, {"t": tab}, root, lambda _n, rows: rows, ["workbook", "row_no"],
                       dt.date(2026, 7, 31), days_per_commit=150, compact_every=3)["t"]
    kinds = [r["kind"] for r in spark.read.json(f"{root}/t/_commits").collect()]
    assert "base" in kinds and "delta" in kinds
    assert sorted(out.collect()) == sorted(current_versions(tab).collect())


def test_stored_snapshot_rebuilds_a_staged_tab(spark, small, tmp_path):
    day = dt.date(2026, 7, 30)
    jobs.snapshot_tabs_daily(spark, small, root=str(tmp_path / "days")).count()
    kept = (snapshots.read_snapshots(spark, str(tmp_path / "days"), "2026-07-31", 3)
            .where(F.col("run_date").cast("date") == F.lit(day)).where("tab = 'tattoo_tab'"))
    versions = spark.read.parquet(f"{small}/tattoo_tab.parquet").where(
        F.col("extracted_at") < F.lit("2026-07-31").cast("timestamp"))
    rebuilt, expected = staging.stage_tattoos(kept), staging.stage_tattoos(versions)
    assert rebuilt.exceptAll(expected).count() == 0 and expected.exceptAll(rebuilt).count() == 0


def _as_folders(spark, tables_dir, folder):
    """The landed tabs again, each stored by Spark as a folder of part files."""
    for spec in ALL_TABS:
        read_tab(spark, tables_dir, spec).repartition(3).write.parquet(f"{folder}/{spec.tab}.parquet")
    return str(folder)


def test_cashflow_stream_reads_tabs_stored_as_folders(spark, small, tmp_path):
    stored = _as_folders(spark, small, tmp_path)
    assert_same_rows(spark_rows(jobs.stream_cashflow_ledger(spark, stored)), spark_rows(jobs.cashflow_ledger(spark, small)))
    assert jobs.stream_extract_stats(spark, stored).count() == jobs.extract_stats(spark, small).count()


def test_pnl_stream_reads_tabs_stored_as_folders(spark, small, tmp_path):
    stored = _as_folders(spark, small, tmp_path)
    assert_same_rows(spark_rows(jobs.stream_monthly_pnl(spark, stored)), spark_rows(jobs.build_monthly_pnl(spark, small)))


def test_sales_stream_reads_tabs_stored_as_folders(spark, small, tmp_path):
    stored = _as_folders(spark, small, tmp_path)
    assert_same_rows(spark_rows(jobs.stream_sales_ledger(spark, stored)), spark_rows(jobs.sales_ledger(spark, small)))
