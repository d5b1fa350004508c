"""Laws the models must keep: counts add up, totals reconcile, layout changes nothing."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from libreta import jobs
from libreta.functions import parse_amount, parse_date
from libreta.plans import finance, ledgers, staging
from libreta.sources.tabs import TATTOOS, read_tab
from tests.builders import make_tab


def test_union_counts_add_up(spark, small):
    parts = [jobs.stage_tattoos(spark, small).count(), jobs.stage_art(spark, small).count(),
             jobs.stage_makeup(spark, small).count()]
    assert jobs.sales_ledger(spark, small).count() == sum(parts)
    outs = [jobs.stage_expenses(spark, small).count(),
            jobs.stage_withdrawals(spark, small).count()]
    assert jobs.cashflow_ledger(spark, small).count() == sum(outs)


def test_mart_totals_equal_ledger_totals(spark, small):
    rows = jobs.reconcile_marts(spark, small).collect()
    assert rows and all(r["matches"] for r in rows)


def test_repartitioning_changes_nothing(spark, small):
    tabs = {s.tab: read_tab(spark, small, s) for s in (TATTOOS,)}
    base = staging.stage_tattoos(tabs["tattoo_tab"])
    shuffled = staging.stage_tattoos(tabs["tattoo_tab"].repartition(13, "notas"))
    assert sorted(base.collect()) == sorted(shuffled.collect())


def test_strict_amount_fails_only_on_current_keyed_rows(spark):
    import datetime as dt
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    # Made-up rows: a malformed amount superseded later, and a keyless footer.
    ok = make_tab(spark, TATTOOS, [
        {"row_no": 7, "nombre": "Ana", "precio": "85 mil", "extracted_at": early},
        {"row_no": 7, "nombre": "Ana", "precio": "85,000", "extracted_at": late},
        {"row_no": 8, "nombre": "", "precio": "$12.345.678"},
    ])
    assert [r["price_clp"] for r in staging.stage_tattoos(ok).collect()] == [85000.0]
    bad = make_tab(spark, TATTOOS, [{"row_no": 7, "nombre": "Ana", "precio": "NaN"}])
    with pytest.raises(PySparkException):
        staging.stage_tattoos(bad).collect()


@settings(max_examples=25, deadline=None)
@given(st.dates(min_value=__import__("datetime").date(1, 1, 1),
                max_value=__import__("datetime").date(9999, 12, 31)),
       st.booleans(), st.integers(min_value=-10**12, max_value=10**12))
def test_format_then_parse_is_identity(spark, day, padded, amount):
    text = f"{day.day:02d}/{day.month:02d}/{day.year}" if padded else \
        f"{day.day}/{day.month}/{day.year}"
    grouped = f"{amount:,}"
    row = spark.createDataFrame([(text, grouped)], "d string, a string").select(
        parse_date("d").alias("d"), parse_amount("a").alias("a")).first()
    assert row["d"] == day
    assert row["a"] == float(amount)


def test_ledger_tests_pass_on_valid_inputs(spark, odd):
    rows = jobs.ledger_tests(spark, odd).collect()
    assert len(rows) == 4 and all(r["passed"] for r in rows)


def test_quality_checks_catch_planted_faults(spark):
    from libreta.operators.quality import check_accepted_values, check_not_null
    # Made-up ledger rows with one NULL name and one unknown business line.
    df = spark.createDataFrame([("tattoo", "Ana"), ("tatoo", None), (None, "")],
                               "business_line string, client_name string")
    assert check_not_null(df, "client_name").count() == 1
    bad = check_accepted_values(df, "business_line", ledgers.BUSINESS_LINES).collect()
    assert [(r["value"], r["n_records"]) for r in bad] == [("tatoo", 1)]


def test_pnl_by_line_sums_to_pnl(spark, small):
    sales, cash = jobs.build_sales(spark, small), jobs.build_cashflow(spark, small)
    bmap = spark.read.parquet(f"{small}/business_map.parquet")
    overall = finance.monthly_pnl(sales, cash).agg(
        *[F.sum(c).alias(c) for c in ("revenue_clp", "expense_clp", "withdrawal_clp")]).first()
    split = finance.monthly_pnl_by_line(sales, cash, bmap).agg(
        *[F.sum(c).alias(c) for c in ("revenue_clp", "expense_clp", "withdrawal_clp")]).first()
    for c in ("revenue_clp", "expense_clp", "withdrawal_clp"):
        assert split[c] == pytest.approx(overall[c], rel=1e-12)


def test_daily_calendar_is_gap_free_and_reconciles(spark, small):
    cal = jobs.daily_revenue_calendar(spark, small)
    per_pair = cal.groupBy("workbook", "business_line").agg(
        F.count("*").alias("days"), F.min("day").alias("lo"), F.max("day").alias("hi"),
        F.sum("n_transactions").alias("n"), F.sum("revenue_clp").alias("rev"))
    dated = jobs.build_sales(spark, small).filter(F.col("transaction_date").isNotNull())
    truth = dated.groupBy("workbook", "business_line").agg(
        F.count("*").alias("n_true"), F.coalesce(F.sum("price_clp"), F.lit(0.0)).alias("rev_true"),
        F.min("transaction_date").alias("lo_true"), F.max("transaction_date").alias("hi_true"))
    rows = per_pair.join(truth, ["workbook", "business_line"], "full").collect()
    assert rows
    for r in rows:
        assert r["days"] == (r["hi"] - r["lo"]).days + 1
        assert (r["lo"], r["hi"], r["n"]) == (r["lo_true"], r["hi_true"], r["n_true"])
        assert r["rev"] == pytest.approx(r["rev_true"], rel=1e-9)
    assert cal.groupBy("workbook", "business_line", "day").count().filter("count > 1").count() == 0
