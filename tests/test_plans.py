"""Physical plans: pruned scans, sorts after the shuffle, no Python in the core models, no cross joins."""

from __future__ import annotations

import pytest

from libreta import jobs
from libreta.operators.merge import merge_latest


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


CORE = ["stage_tattoos", "stage_art", "stage_makeup", "stage_expenses", "stage_withdrawals",
        "sales_ledger", "cashflow_ledger", "monthly_pnl_by_line", "churn_risk", "seasonality",
        "campaign_roas", "rolling_90d_revenue", "cumulative_cash_position", "rfm_scores"]

NO_CROSS = CORE + ["campaign_overlap_check", "campaign_daily_attribution", "header_drift_report",
                   "sheet_edit_audit", "snapshot_diff", "client_cohort_retention",
                   "top_clients_by_revenue", "price_outlier_sessions", "tenant_overview",
                   "year_over_year_revenue", "month_over_month_growth", "duplicate_session_finder"]


@pytest.mark.parametrize("name", CORE)
def test_core_models_stay_in_the_jvm(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", NO_CROSS)
def test_no_cartesian_or_nested_loop_joins(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_current_version_limits_before_the_shuffle(spark, small):
    plan = _plan(jobs.stage_tattoos(spark, small))
    assert "WindowGroupLimit" in plan and "Final" in plan
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" not in plan[plan.index("Exchange"):]


def test_merged_state_is_not_sorted_before_the_shuffle(spark):
    versions = spark.createDataFrame([("wb", 1, 1, "old"), ("wb", 1, 2, "new"), ("wb", 2, 1, "only")],
                                     "workbook string, row_no int, extracted_at int, cell string")
    latest = merge_latest(None, versions, ["workbook", "row_no"])
    assert sorted(r["cell"] for r in latest.collect()) == ["new", "only"]
    plan = _plan(merge_latest(None, versions, ["workbook", "row_no"]))
    assert "Sort" not in plan[plan.rindex("Exchange"):]


def test_unused_cells_are_pruned_from_the_scan(spark, small):
    staged = _plan(jobs.stage_tattoos(spark, small))
    assert "sena" not in staged
    revenue = jobs.build_fct_revenue(spark, small)
    plan = _plan(revenue)
    for cell in ("rut", "telefono", "notas", "tatuaje", "cuadro", "lugar"):
        assert f"{cell}:" not in plan


def test_business_map_is_broadcast_after_its_size_check(spark, small):
    assert "BroadcastHashJoin" in _plan(jobs.monthly_pnl_by_line(spark, small))
