"""Stored pipelines: partitioned ledgers, incremental merges, serving exports, nightly refresh.

Everything written here goes through :mod:`libreta.sources.lake`: fresh
folders plus an append-only commit log, so reruns replace what readers see
without deleting anything and a failed run leaves readers on the last
complete version.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from libreta.functions import parse_amount
from libreta.operators.merge import merge_by_day
from libreta.operators.versions import is_cleared
from libreta.plans import ledgers, staging
from libreta.plans.ledgers import CASHFLOW_SCHEMA, SALES_SCHEMA
from libreta.sources import lake
from libreta.sources.tabs import ART, EXPENSES, MAKEUP, TATTOOS, WITHDRAWALS

MANIFEST = "_manifest"
MARKER = "last_updated.txt"


# ---------------------------------------------------------------- partitioned ledgers

def with_year_month(df: DataFrame, date_col: str = "transaction_date") -> DataFrame:
    """Add ``year`` and ``month`` (1-12) of ``date_col``; NULL for undated rows."""
    return df.withColumn("year", F.year(date_col)).withColumn("month", F.month(date_col))


def write_partitioned(df: DataFrame, root: str, name: str,
                      date_col: str = "transaction_date") -> str:
    """Store ``df`` partitioned by year and month of ``date_col``; returns the version.

    Rows are rebalanced by month: adaptive execution splits a month that is
    larger than a task should write and joins small ones, so tasks and files
    follow the data's size. Undated rows land in the NULL partition.
    """
    spread = with_year_month(df, date_col).hint("rebalance", "year", "month")
    return lake.write_version(spread, root, name, partition_by=["year", "month"])


def write_partitioned_ledgers(sales: DataFrame, cashflow: DataFrame, root: str) -> DataFrame:
    """Store both ledgers partitioned by year and month; return the sales ledger read back.

    A filter on ``year``/``month`` of the returned frame prunes partitions.
    """
    version = write_partitioned(sales, root, "sales_ledger")
    write_partitioned(cashflow, root, "cashflow_ledger")
    schema = StructType([*SALES_SCHEMA.fields, StructField("year", IntegerType()),
                         StructField("month", IntegerType())])
    stored = lake.read_version(sales.sparkSession, root, "sales_ledger", version, schema)
    return stored.select(*schema.fieldNames())


# ---------------------------------------------------------------- incremental merges

def _sales_versions(tabs: dict[str, DataFrame]) -> DataFrame:
    return ledgers.sales_ledger(staging.stage_versions(tabs["tattoo_tab"], TATTOOS),
                                staging.stage_versions(tabs["art_tab"], ART),
                                staging.stage_versions(tabs["makeup_tab"], MAKEUP),
                                keep=staging.VERSION_COLUMNS)


def _cashflow_versions(tabs: dict[str, DataFrame]) -> DataFrame:
    return ledgers.cashflow_ledger(staging.stage_versions(tabs["expense_tab"], EXPENSES),
                                   staging.stage_versions(tabs["withdrawal_tab"], WITHDRAWALS),
                                   keep=staging.VERSION_COLUMNS)


def live_ledger(state: DataFrame, schema, amount: str, strict: bool = True) -> DataFrame:
    """The ledger view of a merged state: live rows, amounts parsed strictly.

    With ``strict=False`` the lenient amount kept in the state is used
    instead, for intermediate results computed while later versions may
    still replace a malformed amount.
    """
    live = state.filter(F.col("_live"))
    if not strict:
        return live.select(*schema.fieldNames())
    return live.select(*[parse_amount("_amount_text").alias(amount) if f.name == amount
                         else F.col(f.name) for f in schema.fields])


def incremental_ledger_merge(spark: SparkSession, tabs: dict[str, DataFrame], root: str,
                             until: dt.date, days_per_commit: int = 1) -> dict[str, DataFrame]:
    """Merge every uncommitted extract day up to ``until`` into the stored ledgers.

    Each day's rows become ledger-shaped versions and are merged into the
    stored sales and cash-outflow states keyed as the ledgers are (latest
    ``extracted_at`` wins; cleared or keyless versions are tombstones).
    Committed days are skipped on restart and a day merged twice changes
    nothing. Returns the two ledgers read from the stored states.
    """
    sources = {"sales_state": _sales_versions(tabs),
               "cashflow_state": _cashflow_versions(tabs)}
    keys = {"sales_state": ["business_line", "workbook", "row_no"],
            "cashflow_state": ["cashflow_type", "workbook", "row_no"]}
    out = {}
    for name, source in sources.items():
        merged = merge_by_day(spark, {name: source}, root, lambda _n, rows: rows, keys[name],
                              until, days_per_commit)[name]
        out[name] = merged
    return {"sales_ledger": live_ledger(out["sales_state"], SALES_SCHEMA, "price_clp"),
            "cashflow_ledger": live_ledger(out["cashflow_state"], CASHFLOW_SCHEMA, "amount_clp")}


def merge_tattoo_extracts(spark: SparkSession, tattoo_tab: DataFrame, root: str,
                          until: dt.date, days_per_commit: int = 1) -> DataFrame:
    """Upsert the tattoo tab's daily extracts into the stored current table.

    The stored state keeps the latest version of every sheet row, cleared
    ones included as tombstones; the current table is that state without
    cleared rows, byte for byte as extracted.
    """
    state = merge_by_day(spark, {"tattoo_current": tattoo_tab}, root,
                         lambda _n, rows: rows, ["workbook", "row_no"], until,
                         days_per_commit)["tattoo_current"]
    return state.filter(~is_cleared(TATTOOS.cells)).select(*tattoo_tab.columns)


# ---------------------------------------------------------------- serving

def publish_serving(marts: dict[str, DataFrame], serving_root: str, run_ts: str) -> None:
    """Write every mart under ``<serving>/<run_ts>/<mart>/``, then show them to readers at once.

    A manifest names the version of each mart and is committed after all of them are written;
    then the text file ``<serving>/last_updated.txt`` gets ``run_ts``. Readers follow both, so a
    publish that fails part way changes nothing for them, also when it repeats a ``run_ts``.
    """
    base = f"{serving_root.rstrip('/')}/{run_ts}"
    versions = {name: lake.write_version(df, base, name) for name, df in marts.items()}
    spark = next(iter(marts.values())).sparkSession
    lake.append_commit(spark, base, MANIFEST, lake.new_version(), {"marts": json.dumps(versions)})
    lake.write_text_file(spark, f"{serving_root.rstrip('/')}/{MARKER}", run_ts)


def serving_run_ts(spark: SparkSession, serving_root: str) -> str | None:
    """The published version readers should use, from the marker."""
    try:
        row = spark.read.text(f"{serving_root.rstrip('/')}/{MARKER}").agg(
            F.max("value").alias("v")).first()
    except AnalysisException:  # nothing published yet
        return None
    return row["v"] if row else None


def read_serving(spark: SparkSession, serving_root: str, mart: str) -> DataFrame:
    """A published mart, resolved through the marker."""
    run_ts = serving_run_ts(spark, serving_root)
    if run_ts is None:
        raise FileNotFoundError(f"nothing published under {serving_root}")
    base = f"{serving_root.rstrip('/')}/{run_ts}"
    versions = json.loads(lake.latest_commit(spark, base, MANIFEST, ("marts",))["marts"])
    return lake.read_version(spark, base, mart, versions[mart])


def serving_summary(spark: SparkSession, serving_root: str, marts: list[str]) -> DataFrame:
    """One row per mart as read through the marker: mart, rows, run_ts."""
    run_ts = serving_run_ts(spark, serving_root)
    frames = [read_serving(spark, serving_root, m).agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(m).alias("mart"), "n_rows", F.lit(run_ts).alias("run_ts"))
              for m in marts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
