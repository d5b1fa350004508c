"""Recover exported tabs that landing rejects because they were renamed, shifted or mistyped.

A header row is recognised by its cells instead of its place: it holds each header that the tab must
have exactly once, whatever the case and spacing. Where one tab of the workbook has such a row, its
data land under the configured names, so nobody has to mend the spreadsheet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from libreta.functions import WS, has_text
from libreta.operators.joins import checked_broadcast
from libreta.plans import ingest
from libreta.sources import lake
from libreta.sources.raw import commit_landing, landing_version


def plain_header(c: Column) -> Column:
    """A header in lower case, without outer white space, and with single spaces inside."""
    return F.lower(F.trim(F.regexp_replace(c, WS + "+", " ")))


def fitting_rows(grid: DataFrame, configs: list[ingest.SheetConfig]) -> DataFrame:
    """The first row of every tab that fits a configured sheet: workbook, sheet, source_sheet, header_row."""
    wanted = F.transform(ingest.configs_literal(configs), lambda c: F.struct(
        c["sheet"].alias("sheet"), F.transform(c["required"], plain_header).alias("required")))

    def fits(cells: Column) -> Column:
        return F.filter(wanted, lambda c: F.forall(
            c["required"], lambda h: F.size(F.filter(cells, lambda x: x == h)) == 1))

    # The one-element array binds the normalised cells, so they are computed once a row.
    sheets = F.flatten(F.transform(F.array(F.transform("cells", plain_header)), fits))
    return (grid.select("workbook", F.col("sheet").alias("source_sheet"), "row_no", F.explode(sheets).alias("c"))
            .groupBy("workbook", F.col("c.sheet").alias("sheet"), "source_sheet")
            .agg(F.min("row_no").alias("header_row")))


def choose_sources(audit: DataFrame, fitting: DataFrame) -> DataFrame:
    """The tab to read each rejected sheet from: the one of its own name, else the only one that fits."""
    found = F.struct("source_sheet", "header_row")
    own = F.max(F.when(F.col("source_sheet") == F.col("sheet"), found))
    only = F.when(F.count(F.lit(1)) == 1, F.max(found))
    return (fitting.join(audit.where("status = 'failed'").select("workbook", "sheet"), ["workbook", "sheet"], "left_semi")
            .groupBy("workbook", "sheet").agg(F.coalesce(own, only).alias("s"))
            .where("s is not null").select("workbook", "sheet", "s.*"))


def repaired_rows(grid: DataFrame, sources: DataFrame) -> DataFrame:
    """The data rows below the chosen headers, with those headers: workbook, sheet, row_no, cells, header."""
    tabs = grid.select("workbook", F.col("sheet").alias("source_sheet"), "row_no", "cells")
    headers = tabs.withColumnRenamed("row_no", "header_row").withColumnRenamed("cells", "header")
    chosen = headers.join(checked_broadcast(sources), ["workbook", "source_sheet", "header_row"])
    return (tabs.join(checked_broadcast(chosen), ["workbook", "source_sheet"])
            .where((F.col("row_no") > F.col("header_row")) & F.exists("cells", has_text))
            .select("workbook", "sheet", "row_no", "cells", "header"))


def configured_cells(required: tuple[str, ...]) -> Column:
    """A map from each required header, as configured, to the row's cell; short rows are padded with ''."""
    def cell(name: str) -> Column:
        at = F.array_position(F.transform("header", plain_header), plain_header(F.lit(name)))
        return F.coalesce(F.get("cells", (at - 1).cast("int")), F.lit(""))

    names = list(dict.fromkeys(required))
    return F.map_from_arrays(F.array(*[F.lit(h) for h in names]).cast("array<string>"),
                             F.array(*[cell(h) for h in names]).cast("array<string>"))


def repair_sheet_exports(spark: SparkSession, grid: DataFrame, configs_df: DataFrame, raw_root: str) -> DataFrame:
    """Land sound tabs as they are and repaired ones by their required columns; return the audit of both.

    A repaired tab is a landing of the same raw table that sound tabs of that sheet go to, so readers
    need not tell them apart. Sheets whose names give no file name of their own stay failed. The audit
    is stored as ``_repairs`` under ``raw_root``.
    """
    configs = ingest.load_configs(configs_df)
    audit = ingest.land_sheet_exports(spark, grid, configs_df, raw_root)
    slugs = ingest.sheet_slugs_of(spark, configs)
    names = list(slugs.values())
    placed = [c for c in configs if slugs[c.sheet] and names.count(slugs[c.sheet]) == 1]
    sources = lake.store_table(choose_sources(audit, fitting_rows(grid, placed)), raw_root, "_repair_sources")
    rows = repaired_rows(grid, sources)
    version = landing_version()
    for c in placed:
        path = f"{raw_root.rstrip('/')}/{slugs[c.sheet]}"
        tab = rows.where(F.col("sheet") == c.sheet).select(
            "workbook", "row_no", configured_cells(c.required).alias("cells"))
        ingest.raw_table(tab, list(dict.fromkeys(c.required))).write.parquet(f"{path}/landing={version}")
        commit_landing(sources.where(F.col("sheet") == c.sheet), path, version)
    counts = rows.groupBy("workbook", "sheet").agg(F.count(F.lit(1)).alias("_n"))
    header_rows = spark.createDataFrame([(c.sheet, c.header_row) for c in configs], "sheet string, _configured int")
    sound, repaired = F.col("status") == "success", F.col("source_sheet").isNotNull()
    out = (audit.join(F.broadcast(header_rows), "sheet").join(sources, ["workbook", "sheet"], "left")
           .join(counts, ["workbook", "sheet"], "left"))
    return lake.store_table(out.select(
        "workbook", "sheet",
        F.when(sound, "sound").when(repaired, "repaired").otherwise("failed").alias("status"),
        F.when(sound, F.col("sheet")).otherwise(F.col("source_sheet")).alias("source_sheet"),
        F.when(sound, F.col("_configured")).otherwise(F.col("header_row")).alias("header_row"),
        F.when(sound, F.col("n_rows")).when(repaired, F.coalesce("_n", F.lit(0))).cast("bigint").alias("n_rows")),
        raw_root, "_repairs")
