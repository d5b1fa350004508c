"""First books of new workbooks: from raw sheet exports through landing and staging to the monthly P&L.

A tab that cannot be read is left out as a whole, whether its header is wrong or one amount of a
keyed row is malformed; all other tabs count as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from libreta.operators.frames import union_all
from libreta.plans import finance, ingest, ledgers, staging
from libreta.sources import lake
from libreta.sources.raw import read_landed
from libreta.sources.tabs import ALL_TABS, HEADERS, TabSpec

MALFORMED = "malformed amount in a keyed row"


def _as_tab(raw: DataFrame, spec: TabSpec) -> DataFrame:
    """A raw table's columns under the landed tab's names; headers that it lacks are ''."""
    have = {c.lower() for c in raw.columns}
    return raw.select("workbook", "row_no", *[
        (F.coalesce(F.col(f"`{HEADERS[c]}`"), F.lit("")) if HEADERS[c].lower() in have else F.lit("")).alias(c)
        for c in spec.cells])


def books_from_exports(spark: SparkSession, grid: DataFrame, configs_df: DataFrame, root: str) -> DataFrame:
    """Land ``grid`` under ``root``, store both ledgers and return the monthly P&L per workbook.

    ``n_failed_tabs`` counts the workbook's configured tabs that failed. The final audit is stored as
    ``books_audit``; the ledgers are tables of their own, and the views ``exports_sales_ledger`` and
    ``exports_cashflow_ledger``.
    """
    audit = ingest.land_sheet_exports(spark, grid, configs_df, f"{root}/raw")
    slugs = ingest.sheet_slugs_of(spark, ingest.load_configs(configs_df))
    staged, malformed = {}, []
    for spec in ALL_TABS:
        if spec.sheet in slugs:
            tab = _as_tab(read_landed(spark, f"{root}/raw/{slugs[spec.sheet]}"), spec)
        else:
            cells = ", ".join(f"{c} string" for c in spec.cells)
            tab = spark.createDataFrame([], f"workbook string, row_no int, {cells}")
        rows = staging.typed(tab, spec, strict=False, keep=("malformed",))
        bad = lake.store_table(rows.filter("malformed").select("workbook", F.lit(spec.sheet).alias("sheet")).distinct(),
                               root, f"malformed_{spec.tab}")
        staged[spec.tab] = rows.join(bad, "workbook", "left_anti")
        malformed.append(bad)
    fault = union_all(malformed).withColumn("_fault", F.lit(MALFORMED))
    audit = lake.store_table(audit.join(fault, ["workbook", "sheet"], "left").select(
        "workbook", "sheet", F.when(F.col("_fault").isNull(), F.col("status")).otherwise("failed").alias("status"),
        F.when(F.col("_fault").isNull(), F.col("n_rows")).alias("n_rows"), F.coalesce("error", "_fault").alias("error")),
        root, "books_audit")
    sales = lake.materialize(ledgers.sales_ledger(*(staged[t] for t in ("tattoo_tab", "art_tab", "makeup_tab"))),
                             "exports_sales_ledger", "table", root)
    cash = lake.materialize(ledgers.cashflow_ledger(staged["expense_tab"], staged["withdrawal_tab"]),
                            "exports_cashflow_ledger", "table", root)
    failed = audit.groupBy("workbook").agg(F.count_if(F.col("status") == "failed").alias("n_failed_tabs"))
    return finance.monthly_pnl(sales, cash).join(failed, "workbook", "left")
