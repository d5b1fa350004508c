"""Runnable jobs: one function per named query, taking (spark, tables_dir).

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``:
the five landed tabs (``tattoo_tab``, ``art_tab``, ``makeup_tab``,
``expense_tab``, ``withdrawal_tab``), ``sheet_grid``, ``sheet_configs``,
``ad_campaigns`` and ``business_map``. Each job reads what it needs,
composes the plan from :mod:`libreta.plans` and returns a DataFrame without
running an action, unless its purpose is to store something (marts,
snapshots, published exports), in which case it writes under the session's
shared folder and returns the read-back.

Dates that a job reports against (``as_of``, run dates, cutoffs) are
arguments with the defaults of the nightly run, never the clock.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from libreta.functions import utc_date
from libreta.operators.frames import union_all
from libreta.plans import campaigns as camp
from libreta.plans import (
    audits, books, clients, finance, ingest, landings, ledgers, models, nowcast, people, pipeline, ranges, repair,
    reports, scores, staging, star, timeseries,
)
from libreta.plans.tests import ledger_tests as _ledger_tests
from libreta.sources import lake, snapshots
from libreta.streaming import extract_stats as stream_stats
from libreta.streaming import lapses as stream_lapses
from libreta.streaming import ledgers as streams
from libreta.sources.tabs import (
    ALL_TABS, ART, EXPENSES, MAKEUP, TATTOOS, WITHDRAWALS, read_tab, read_table,
)

AS_OF = "2026-07-31"
INACTIVE_DAYS = 180
MIN_VISITS = 5


# ---------------------------------------------------------------- staging

def _view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model to SQL under ``name`` and return it."""
    df.createOrReplaceTempView(name)
    return df


def staged_tattoos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tattoo staging model as a plan, without registering a view."""
    return staging.stage_tattoos(read_tab(spark, tables_dir, TATTOOS))


def staged_art(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The art staging model as a plan, without registering a view."""
    return staging.stage_art(read_tab(spark, tables_dir, ART))


def staged_makeup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The makeup staging model as a plan, without registering a view."""
    return staging.stage_makeup(read_tab(spark, tables_dir, MAKEUP))


def staged_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expense staging model as a plan, without registering a view."""
    return staging.stage_expenses(read_tab(spark, tables_dir, EXPENSES))


def staged_withdrawals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The withdrawal staging model as a plan, without registering a view."""
    return staging.stage_withdrawals(read_tab(spark, tables_dir, WITHDRAWALS))


def stage_tattoos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed tattoo sessions, exposed as the view ``stage_tattoos``."""
    return _view(staged_tattoos(spark, tables_dir), "stage_tattoos")


def stage_art(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed artwork sales, exposed as the view ``stage_art``."""
    return _view(staged_art(spark, tables_dir), "stage_art")


def stage_makeup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed makeup bookings, exposed as the view ``stage_makeup``."""
    return _view(staged_makeup(spark, tables_dir), "stage_makeup")


def stage_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed expenses, exposed as the view ``stage_expenses``."""
    return _view(staged_expenses(spark, tables_dir), "stage_expenses")


def stage_withdrawals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed owner withdrawals, exposed as the view ``stage_withdrawals``."""
    return _view(staged_withdrawals(spark, tables_dir), "stage_withdrawals")


# ---------------------------------------------------------------- ledgers

def build_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales ledger as a plan over the three sales tabs."""
    return ledgers.sales_ledger(staged_tattoos(spark, tables_dir), staged_art(spark, tables_dir),
                                staged_makeup(spark, tables_dir))


def build_cashflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cash-outflow ledger as a plan over the two outflow tabs."""
    return ledgers.cashflow_ledger(staged_expenses(spark, tables_dir),
                                   staged_withdrawals(spark, tables_dir))


def sales_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale of the three business lines, exposed as the view ``sales_ledger``."""
    return _view(build_sales(spark, tables_dir), "sales_ledger")


def cashflow_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every expense and owner withdrawal, exposed as the view ``cashflow_ledger``."""
    return _view(build_cashflow(spark, tables_dir), "cashflow_ledger")


def ledger_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four declared data tests with failing-row counts."""
    return _ledger_tests(staged_tattoos(spark, tables_dir), build_sales(spark, tables_dir),
                         build_cashflow(spark, tables_dir))


# ---------------------------------------------------------------- marts

def _stored(df: DataFrame, name: str) -> DataFrame:
    """Store a mart as a committed table and return its read-back."""
    return lake.store_table(df, lake.lake_root(df.sparkSession, "marts"), name)


def build_fct_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revenue mart as a plan, before it is stored."""
    return finance.fct_revenue(build_sales(spark, tables_dir))


def fct_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per workbook and line, stored as a mart table."""
    return _stored(build_fct_revenue(spark, tables_dir), "fct_revenue")


def build_dim_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client dimension as a plan, before it is stored."""
    return clients.dim_clients(build_sales(spark, tables_dir), staged_tattoos(spark, tables_dir))


def dim_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client dimension, stored as a mart table."""
    return _stored(build_dim_clients(spark, tables_dir), "dim_clients")


def build_monthly_pnl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly P&L as a plan, before it is stored."""
    return finance.monthly_pnl(build_sales(spark, tables_dir), build_cashflow(spark, tables_dir))


def monthly_pnl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly P&L per workbook, stored as a mart table."""
    return _stored(build_monthly_pnl(spark, tables_dir), "monthly_pnl")


def monthly_pnl_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly P&L per workbook and business line, outflows mapped by the business map."""
    return finance.monthly_pnl_by_line(build_sales(spark, tables_dir),
                                       build_cashflow(spark, tables_dir),
                                       read_table(spark, tables_dir, "business_map"))


def loyal_clients(spark: SparkSession, tables_dir: str, min_visits: int = MIN_VISITS) -> DataFrame:
    """Clients with five or more distinct visit dates."""
    return clients.loyal_clients(build_dim_clients(spark, tables_dir), min_visits)


def churn_risk(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
               inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """Clients with days since their last visit on ``as_of`` and a churn status."""
    return clients.churn_risk(build_sales(spark, tables_dir), as_of, inactive_days)


def channel_performance(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                        inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """Repeat, loyal and active clients and revenue per acquisition channel."""
    return clients.channel_performance(build_sales(spark, tables_dir),
                                       staged_tattoos(spark, tables_dir), as_of, inactive_days)


def at_risk_loyal_contacts(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                           inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """Loyal clients at risk of churning, with their contact details."""
    return clients.at_risk_loyal_contacts(build_sales(spark, tables_dir),
                                          staged_tattoos(spark, tables_dir), as_of,
                                          inactive_days)


def seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strong, weak and mixed months of the year per workbook."""
    return finance.seasonality(build_sales(spark, tables_dir))


def campaign_roas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return on ad spend per campaign."""
    return camp.campaign_roas(staged_tattoos(spark, tables_dir),
                              read_table(spark, tables_dir, "ad_campaigns"))


def campaign_roas_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns that reliably earn or burn money, told from those that rest on a few sales."""
    return ranges.campaign_roas_ranges(staged_tattoos(spark, tables_dir),
                                       read_table(spark, tables_dir, "ad_campaigns"))


def seasonality_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months of the year that are reliably strong or weak, given how few sales they may rest on."""
    return ranges.seasonality_ranges(build_sales(spark, tables_dir))


def campaign_daily_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily credited tattoo revenue per campaign."""
    return camp.campaign_daily_attribution(staged_tattoos(spark, tables_dir),
                                           read_table(spark, tables_dir, "ad_campaigns"))


def campaign_overlap_check(spark: SparkSession, tables_dir: str, until: str = AS_OF) -> DataFrame:
    """Overlapping campaigns of one workbook and channel, and campaigns with impossible dates."""
    return camp.campaign_overlap_check(read_table(spark, tables_dir, "ad_campaigns"), until)


# ---------------------------------------------------------------- reports

def revenue_by_style(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and mean price per workbook, line, style and year."""
    return reports.revenue_by_style(build_sales(spark, tables_dir))


def expense_by_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly expenses per category with each category's share of the month."""
    return reports.expense_by_category_month(
        ledgers.cashflow_ledger(staged_expenses(spark, tables_dir),
                                staged_withdrawals(spark, tables_dir)))


def withdrawals_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner withdrawals per workbook, year and reason."""
    return reports.withdrawals_by_reason(build_cashflow(spark, tables_dir))


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly tattoo revenue share per payment method."""
    return reports.payment_method_mix(build_sales(spark, tables_dir))


def revenue_by_comuna(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tattoo sessions, clients and revenue per client comuna."""
    return reports.revenue_by_comuna(staged_tattoos(spark, tables_dir))


def tenant_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per business workbook."""
    return reports.tenant_overview(build_sales(spark, tables_dir),
                                   build_cashflow(spark, tables_dir))


def duplicate_session_finder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales typed twice on distinct sheet rows."""
    return reports.duplicate_session_finder(build_sales(spark, tables_dir))


def first_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC date of the first extract of every sales sheet row, per business line."""
    frames = []
    for line, spec in (("tattoo", TATTOOS), ("art", ART), ("makeup", MAKEUP)):
        tab = read_table(spark, tables_dir, spec.tab)
        frames.append(tab.groupBy("workbook", "row_no")
                      .agg(F.min("extracted_at").alias("_first"))
                      .select(F.lit(line).alias("business_line"), "workbook", "row_no",
                              utc_date("_first").alias("captured_on")))
    return union_all(frames)


def late_entry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days after the sale each sales row first reached the sheet."""
    return reports.late_entry_report(build_sales(spark, tables_dir),
                                     first_capture(spark, tables_dir))


def cumulative_cash_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cash in and out with the running net per workbook."""
    return timeseries.cumulative_cash_position(build_sales(spark, tables_dir),
                                               build_cashflow(spark, tables_dir))


def rolling_90d_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 90-day revenue and active clients per workbook and sales day."""
    return timeseries.rolling_90d_revenue(build_sales(spark, tables_dir))


def month_over_month_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue growth on a gap-free month calendar."""
    return timeseries.month_over_month_growth(build_sales(spark, tables_dir))


def year_over_year_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per line against the same month a year earlier."""
    return timeseries.year_over_year_revenue(build_sales(spark, tables_dir))


def daily_revenue_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free daily revenue per workbook and business line."""
    return timeseries.daily_revenue_calendar(build_sales(spark, tables_dir))


def client_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cohort retention per workbook."""
    return timeseries.client_cohort_retention(build_sales(spark, tables_dir))


def top_clients_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-spending clients of each workbook."""
    return scores.top_clients_by_revenue(build_dim_clients(spark, tables_dir))


def rfm_scores(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores per client."""
    return scores.rfm_scores(clients.churn_risk(build_sales(spark, tables_dir), as_of,
                                                INACTIVE_DAYS))


def price_outlier_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tattoo sessions priced far from their style's median in the workbook."""
    return scores.price_outlier_sessions(staged_tattoos(spark, tables_dir))


def approx_distinct_clients_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct clients per workbook and month."""
    return scores.approx_distinct_clients_monthly(build_sales(spark, tables_dir))


def price_quantiles_by_style(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile tattoo price per style."""
    return scores.price_quantiles_by_style(staged_tattoos(spark, tables_dir))


def visit_gap_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile days between visits per workbook."""
    return scores.visit_gap_quantiles(build_sales(spark, tables_dir))


def approx_top_styles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter styles per business line and year."""
    return scores.approx_top_styles(build_sales(spark, tables_dir))


def reconcile_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart totals against ledger totals for every workbook."""
    sales = build_sales(spark, tables_dir)
    cash = build_cashflow(spark, tables_dir)
    return scores.reconcile_marts(sales, cash, finance.fct_revenue(sales),
                                  finance.monthly_pnl(sales, cash),
                                  clients.dim_clients(sales, staged_tattoos(spark, tables_dir)))


def normalized_client_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants of one client name within a workbook."""
    return people.normalized_client_groups(build_sales(spark, tables_dir))


def client_contact_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated contacts per folded client name."""
    return people.client_contact_book(staged_tattoos(spark, tables_dir))


def invalid_rut_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RUTs with an invalid shape or check digit."""
    return people.invalid_rut_report(staged_tattoos(spark, tables_dir))


def client_identity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client names linked into persons through shared contact details."""
    return people.client_identity_resolution(spark, build_sales(spark, tables_dir),
                                             staged_tattoos(spark, tables_dir))


def client_phone_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone number history per client with validity dates, stored as a history table."""
    return _stored(people.client_phone_history(staged_tattoos(spark, tables_dir)),
                   "client_phone_history")


# ---------------------------------------------------------------- sheet grids

def sheet_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exported tab with its used dimensions."""
    return ingest.sheet_catalog(read_table(spark, tables_dir, "sheet_grid"))


def sheet_slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw file name of every sheet name, flagging empty or shared ones."""
    return ingest.sheet_slugs(read_table(spark, tables_dir, "sheet_grid"),
                              read_table(spark, tables_dir, "sheet_configs"))


def header_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, extra and duplicated headers per workbook and configured tab."""
    configs = ingest.load_configs(read_table(spark, tables_dir, "sheet_configs"))
    return ingest.header_drift_report(read_table(spark, tables_dir, "sheet_grid"), configs)


def land_sheet_exports(spark: SparkSession, tables_dir: str,
                       raw_root: str | None = None) -> DataFrame:
    """Validate exported grids, land every good tab and return the audit of every tab."""
    root = raw_root or lake.lake_root(spark, "raw")
    return ingest.land_sheet_exports(spark, read_table(spark, tables_dir, "sheet_grid"),
                                     read_table(spark, tables_dir, "sheet_configs"), root)


def repair_sheet_exports(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land exported tabs, also renamed, shifted or mistyped ones, and tell where each was found."""
    return repair.repair_sheet_exports(spark, read_table(spark, tables_dir, "sheet_grid"),
                                       read_table(spark, tables_dir, "sheet_configs"),
                                       root or _fresh_root(spark, "repairs"))


def books_from_exports(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Take new workbooks from raw exports to their first monthly P&L; faulty tabs are left out and counted."""
    return books.books_from_exports(spark, read_table(spark, tables_dir, "sheet_grid"),
                                    read_table(spark, tables_dir, "sheet_configs"),
                                    root or _fresh_root(spark, "books"))


def grid_landing_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land every export of the workbooks in order and report what each landing changed."""
    root = root or _fresh_root(spark, "landings")
    landings.land_exports(spark, read_table(spark, tables_dir, "sheet_grid_history"),
                          read_table(spark, tables_dir, "sheet_configs"), root)
    return landings.landing_history(spark, root)


# ---------------------------------------------------------------- version audits

def _each_tab(spark: SparkSession, tables_dir: str, build) -> DataFrame:
    return union_all([build(read_tab(spark, tables_dir, spec), spec) for spec in ALL_TABS])


def current_sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history summary of every sheet row of the five landed tabs."""
    return _each_tab(spark, tables_dir, audits.current_sheet_rows)


def raw_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counters per landed tab and workbook."""
    return _each_tab(spark, tables_dir, audits.raw_quality_report)


def extract_freshness(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """When each workbook's tabs were last extracted and how much the last extract changed."""
    return _each_tab(spark, tables_dir,
                     lambda tab, spec: audits.extract_freshness(tab, spec, as_of))


def sheet_edit_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edit to a landed sheet row with the cells it changed."""
    return _each_tab(spark, tables_dir, audits.sheet_edit_audit)


def extract_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, edited, cleared and repeated sheet rows per extract run, computed in batch."""
    return _each_tab(spark, tables_dir, audits.extract_stats)


def stream_extract_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, edited, cleared and repeated sheet rows per extract run, kept by checkpointed streams."""
    root = _fresh_root(spark, "extract-stats")
    sources = {spec.tab: (tables_dir, f"{spec.tab}.parquet") for spec in ALL_TABS}
    return stream_stats.run_extract_stats(spark, sources, root, f"{root}/_checkpoint")


def snapshot_diff(spark: SparkSession, tables_dir: str, old_date: str = "2026-06-30",
                  new_date: str = AS_OF) -> DataFrame:
    """Sheet rows added, changed or removed between two daily snapshots."""
    return _each_tab(spark, tables_dir,
                     lambda tab, spec: audits.snapshot_diff(tab, spec, old_date, new_date))


def data_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A profile of every text column of the landed tabs."""
    return audits.data_dictionary(_tabs(spark, tables_dir))


def store_snapshots(spark: SparkSession, tables_dir: str, as_of: str, keep_days: int, root: str) -> DataFrame:
    """Write the full snapshots of the ``keep_days`` days up to ``as_of`` and return the readable ones.

    Each run date gets its own committed snapshot: all five tabs with all their cells, partitioned
    by tab, so any model can be rebuilt as of that day. The days share one pass over the tabs'
    versions, whose result is stored first.
    """
    end = dt.date.fromisoformat(as_of)
    days = [end - dt.timedelta(days=back) for back in range(keep_days - 1, -1, -1)]
    frames = [audits.snapshot_versions(read_tab(spark, tables_dir, spec), spec, days[0], end)
              .withColumn("tab", F.lit(spec.tab)) for spec in ALL_TABS]
    versions = lake.store_table(functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames),
                                _fresh_root(spark, "snapshot-versions"), "versions")
    for day in days:
        shown = (F.col("seen") <= F.lit(day)) & (F.col("replaced").isNull() | (F.col("replaced") > F.lit(day)))
        snapshots.write_snapshot(versions.filter(shown).drop("seen", "replaced"), root, day, partition_by=["tab"])
    return snapshots.read_snapshots(spark, root, as_of, keep_days)


def snapshot_tabs_daily(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                        keep_days: int = 3, root: str | None = None) -> DataFrame:
    """Write the retained days' full snapshots of every tab and count the rows of the readable ones."""
    stored = store_snapshots(spark, tables_dir, as_of, keep_days, root or _fresh_root(spark, "snapshots"))
    return (stored.groupBy("tab", "run_date", "workbook")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def pnl_from_snapshots(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                       keep_days: int = 3, root: str | None = None) -> DataFrame:
    """The monthly P&L as it stood on each retained run date, built from the stored snapshots in one pass."""
    stored = store_snapshots(spark, tables_dir, as_of, keep_days, root or _fresh_root(spark, "snapshots"))
    keep = ("run_date", "malformed")
    staged = [staging.typed(stored.filter(F.col("tab") == spec.tab), spec, strict=False, keep=keep)
              for spec in ALL_TABS]
    return finance.pnl_by_run_date(ledgers.sales_ledger(*staged[:3], keep=keep),
                                   ledgers.cashflow_ledger(*staged[3:], keep=keep))


# ---------------------------------------------------------------- stored pipelines

RUN_TS = "2026-07-31T07:00:00Z"
SERVED_MARTS = ("fct_revenue", "dim_clients", "monthly_pnl", "loyal_clients", "churn_risk",
                "channel_performance", "campaign_roas", "seasonality")
CATCH_UP_DAYS_PER_COMMIT = 366


def _fresh_root(spark: SparkSession, label: str) -> str:
    return f"{lake.lake_root(spark, label)}/{lake.new_version()}"


MART_TATTOOS = ("workbook", "row_no", "client_name", "client_phone", "client_email", "client_instagram",
                "acquisition_channel", "style", "tattoo_date", "price_clp")
MART_SALES = ("business_line", "workbook", "row_no", "client_name", "style", "transaction_date", "price_clp")


def _mart_inputs(spark: SparkSession, tables_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Staged tattoos and the sales ledger, stored once under ``root`` with the columns that marts read."""
    staged = staged_tattoos(spark, tables_dir)
    tattoos = lake.store_table(staged.select(*MART_TATTOOS), root, "stage_tattoos")
    whole = tattoos.select("*", *[F.lit(None).cast("string").alias(c) for c in staged.columns if c not in MART_TATTOOS])
    sales = ledgers.sales_ledger(whole, staged_art(spark, tables_dir), staged_makeup(spark, tables_dir))
    return tattoos, lake.store_table(sales.select(*MART_SALES), root, "sales_ledger")


def write_partitioned_ledgers(spark: SparkSession, tables_dir: str,
                              root: str | None = None) -> DataFrame:
    """Store both ledgers partitioned by year and month; return the sales ledger read back."""
    return pipeline.write_partitioned_ledgers(build_sales(spark, tables_dir),
                                              build_cashflow(spark, tables_dir),
                                              root or lake.lake_root(spark, "ledgers"))


def sales_star_schema(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store the sales books as facts with keyed clients and services; return the fact table.

    The keys last as long as ``root``, by default a folder that all runs share.
    """
    tattoos, sales = _mart_inputs(spark, tables_dir, _fresh_root(spark, "star-models"))
    return star.build_star(sales, clients.dim_clients(sales, tattoos), root or lake.lake_root(spark, "star")).sales


def _tabs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {spec.tab: read_tab(spark, tables_dir, spec) for spec in ALL_TABS}


def incremental_ledger_merge(spark: SparkSession, tables_dir: str, until: str = AS_OF,
                             root: str | None = None,
                             days_per_commit: int = CATCH_UP_DAYS_PER_COMMIT) -> DataFrame:
    """Merge extract days into stored ledgers, resuming after the last committed day.

    With a fresh ``root`` this catches up from the first extract; the
    nightly run passes the shared root and ``days_per_commit=1``.
    """
    merged = pipeline.incremental_ledger_merge(
        spark, _tabs(spark, tables_dir), root or _fresh_root(spark, "incremental"),
        dt.date.fromisoformat(until), days_per_commit)
    return merged["sales_ledger"]


def merge_tattoo_extracts(spark: SparkSession, tables_dir: str, until: str = AS_OF,
                          root: str | None = None,
                          days_per_commit: int = CATCH_UP_DAYS_PER_COMMIT) -> DataFrame:
    """Upsert the tattoo tab's extracts into the stored current table and return it."""
    return pipeline.merge_tattoo_extracts(
        spark, read_table(spark, tables_dir, TATTOOS.tab),
        root or _fresh_root(spark, "tattoo-current"), dt.date.fromisoformat(until),
        days_per_commit)


def publish_serving(spark: SparkSession, tables_dir: str, run_ts: str = RUN_TS,
                    serving_root: str | None = None) -> DataFrame:
    """Publish the marts under a versioned folder, move the marker, report through it.

    The sales and the clients' profiles are stored first, so all marts share one computation of them.
    """
    root = serving_root or _fresh_root(spark, "serving")
    work = _fresh_root(spark, "serving-models")
    tattoos, sales = _mart_inputs(spark, tables_dir, work)
    profiles = lake.store_table(clients.client_profiles(sales, tattoos, AS_OF), work, "client_profiles")
    dim = profiles.select(*clients.DIM_COLUMNS)
    marts = {
        "fct_revenue": finance.fct_revenue(sales),
        "dim_clients": dim,
        "monthly_pnl": finance.monthly_pnl(sales, build_cashflow(spark, tables_dir)),
        "loyal_clients": clients.loyal_clients(dim, MIN_VISITS),
        "churn_risk": clients.churn_from_summary(profiles, AS_OF, INACTIVE_DAYS),
        "channel_performance": clients.channels_from_profiles(profiles, AS_OF, INACTIVE_DAYS),
        "campaign_roas": camp.campaign_roas(tattoos, read_table(spark, tables_dir, "ad_campaigns")),
        "seasonality": finance.seasonality(sales),
    }
    pipeline.publish_serving(marts, root, run_ts)
    return pipeline.serving_summary(spark, root, list(SERVED_MARTS))


def nightly_refresh(spark: SparkSession, tables_dir: str, run_date: str = AS_OF,
                    as_of: str = AS_OF, root: str | None = None) -> DataFrame:
    """The daily entry point: land exports, rebuild and store every model, test, publish.

    Each layer is stored before the next reads it (staging, then ledgers,
    then tests and marts), so each is computed once. Stored tables live
    under ``<root>/run_date=<run_date>/``; a rerun for the date commits new
    versions there and leaves other dates alone. If a ledger test fails,
    nothing is published and the previous serving version stays current.
    """
    base = root or lake.lake_root(spark, "nightly")
    day_root = f"{base.rstrip('/')}/run_date={run_date}"
    ingest.land_sheet_exports(spark, read_table(spark, tables_dir, "sheet_grid"),
                              read_table(spark, tables_dir, "sheet_configs"),
                              f"{base.rstrip('/')}/raw")

    def store(df: DataFrame, name: str) -> DataFrame:
        return lake.store_table(df, day_root, name)

    st = {
        "stage_tattoos": store(staged_tattoos(spark, tables_dir), "stage_tattoos"),
        "stage_art": store(staged_art(spark, tables_dir), "stage_art"),
        "stage_makeup": store(staged_makeup(spark, tables_dir), "stage_makeup"),
        "stage_expenses": store(staged_expenses(spark, tables_dir), "stage_expenses"),
        "stage_withdrawals": store(staged_withdrawals(spark, tables_dir), "stage_withdrawals"),
    }
    sales = store(ledgers.sales_ledger(st["stage_tattoos"], st["stage_art"],
                                       st["stage_makeup"]), "sales_ledger")
    cash = store(ledgers.cashflow_ledger(st["stage_expenses"], st["stage_withdrawals"]),
                 "cashflow_ledger")
    tests = store(_ledger_tests(st["stage_tattoos"], sales, cash), "ledger_tests")
    tattoos = st["stage_tattoos"]
    profiles = store(clients.client_profiles(sales, tattoos, as_of), "client_profiles")
    dim = store(profiles.select(*clients.DIM_COLUMNS), "dim_clients")
    marts = {
        "fct_revenue": store(finance.fct_revenue(sales), "fct_revenue"),
        "dim_clients": dim,
        "monthly_pnl": store(finance.monthly_pnl(sales, cash), "monthly_pnl"),
        "loyal_clients": store(clients.loyal_clients(dim, MIN_VISITS), "loyal_clients"),
        "churn_risk": store(clients.churn_from_summary(profiles, as_of, INACTIVE_DAYS), "churn_risk"),
        "channel_performance": store(clients.channels_from_profiles(profiles, as_of, INACTIVE_DAYS),
                                     "channel_performance"),
        "campaign_roas": store(camp.campaign_roas(
            tattoos, read_table(spark, tables_dir, "ad_campaigns")), "campaign_roas"),
        "seasonality": store(finance.seasonality(sales), "seasonality"),
    }
    failed = tests.filter(~F.col("passed")).limit(1).count()
    if failed == 0:
        pipeline.publish_serving(marts, f"{base.rstrip('/')}/serving",
                                 f"{run_date}T07:00:00Z")
    built = {**st, "sales_ledger": sales, "cashflow_ledger": cash, "ledger_tests": tests,
             **marts}
    counts = [(name, df.count()) for name, df in built.items()]
    return spark.createDataFrame(counts, "model string, n_rows bigint")


# ---------------------------------------------------------------- streaming

def _stream_into(spark: SparkSession, tables_dir: str, kinds: tuple[str, ...],
                 with_pnl: bool) -> str:
    root = _fresh_root(spark, "stream")
    sources = {spec.tab: (tables_dir, f"{spec.tab}.parquet") for spec in ALL_TABS}
    streams.run_stream(spark, sources, root, f"{root}/_checkpoint", kinds, with_pnl)
    return root


def stream_sales_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales ledger kept by a checkpointed stream over the three sales tabs."""
    return streams.stored_sales_ledger(spark, _stream_into(spark, tables_dir, ("sales",), False))


def stream_cashflow_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cash-outflow ledger kept by a checkpointed stream over the outflow tabs."""
    return streams.stored_cashflow_ledger(
        spark, _stream_into(spark, tables_dir, ("cashflow",), False))


def stream_client_lapses(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                         inactive_days: int = INACTIVE_DAYS, root: str | None = None) -> DataFrame:
    """Clients' lapses and returns, reported by a checkpointed stream over the three sales tabs."""
    root = root or _fresh_root(spark, "lapses")
    sources = {spec.tab: (tables_dir, f"{spec.tab}.parquet") for spec in (TATTOOS, ART, MAKEUP)}
    return stream_lapses.run_lapses(spark, sources, root, f"{root}/_checkpoint", as_of, inactive_days)


def stream_monthly_pnl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly P&L maintained by a checkpointed stream over all five tabs."""
    return streams.stored_pnl(spark, _stream_into(spark, tables_dir, ("sales", "cashflow"), True))


# ---------------------------------------------------------------- models

CHURN_CUTOFF = "2026-01-01"
CHURN_HORIZON = "2026-06-30"
NOWCAST_TEST = "2025-12-31"


def expense_category_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted categories for uncategorised expenses."""
    return models.expense_category_classifier(staged_expenses(spark, tables_dir))


def churn_model(spark: SparkSession, tables_dir: str, cutoff: str = CHURN_CUTOFF,
                horizon: str = CHURN_HORIZON) -> DataFrame:
    """Each client's chance of returning within six months of the cutoff."""
    return models.churn_model(build_sales(spark, tables_dir), cutoff, horizon)


def revenue_forecast(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Six months of forecast revenue per workbook from level and seasonality."""
    return models.revenue_forecast(build_sales(spark, tables_dir), as_of)


def revenue_nowcast(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                    tested_on: str = NOWCAST_TEST) -> DataFrame:
    """Recent months' revenue once late entries are in, and the same estimate made on an earlier day."""
    versions = streams.sales_versions(*[read_tab(spark, tables_dir, spec) for spec in (TATTOOS, ART, MAKEUP)])
    now, earlier = dt.date.fromisoformat(as_of), dt.date.fromisoformat(tested_on)
    return nowcast.revenue_nowcast(versions, now).unionByName(
        nowcast.revenue_nowcast(versions, earlier, final_on=now))


def client_segments(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Behavioural client segments per workbook."""
    return models.client_segments(build_sales(spark, tables_dir), as_of)
