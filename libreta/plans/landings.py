"""Every landing of a workbook's exports, kept: raw rows as of any landing, and what each one changed.

An export is a workbook's rows with one ``exported_at``. Each run appends the rows of new exports'
good tabs, and then commits the audit of their tabs; rows without a committed audit are never
read. So an export that comes again is skipped, and a failed tab leaves the rows of the landing
before it in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from libreta.operators.frames import union_all
from libreta.plans import ingest
from libreta.sources import lake

EXPORT = ("workbook", "exported_at")
TAB = ("workbook", "sheet")
AUDITS, ROWS = "landing_audit", "landing_rows"


def _committed(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    versions = lake.committed_versions(spark, root, AUDITS)
    base = lake.table_path(root, name)
    return spark.read.parquet(*[f"{base}/v={v}" for v in versions]) if versions else None


def land_exports(spark: SparkSession, grid: DataFrame, configs_df: DataFrame, root: str) -> None:
    """Land every export in ``grid`` that has not landed under ``root`` yet."""
    configs = ingest.load_configs(configs_df)
    landed = _committed(spark, root, AUDITS)
    if landed is not None:
        grid = grid.join(landed.select(*EXPORT).distinct(), list(EXPORT), "left_anti")
    if grid.isEmpty():
        return
    version = lake.new_version()
    audit_path = f"{lake.table_path(root, AUDITS)}/v={version}"
    ingest.tab_audit(grid, configs, EXPORT).write.parquet(audit_path)
    good = spark.read.parquet(audit_path).filter("status = 'success'").select(*EXPORT, "sheet", "header")
    (ingest.data_rows(grid, configs).join(good, [*EXPORT, "sheet"])
     .select(*EXPORT, "sheet", "row_no", ingest.cells_by_header().alias("cells"))
     .write.parquet(f"{lake.table_path(root, ROWS)}/v={version}"))
    lake.append_commit(spark, root, AUDITS, version)


def _landed_from(*window: int) -> Column:
    """The latest export, among a tab's exports in order, whose rows landed."""
    in_order = Window.partitionBy(*TAB).orderBy("exported_at").rowsBetween(*window)
    return F.last(F.when(F.col("status") == "success", F.struct("exported_at", "n_rows")), True).over(in_order)


def rows_as_of(spark: SparkSession, root: str, moment: Column) -> DataFrame:
    """The raw rows readable at ``moment``: ``workbook, exported_at, sheet, row_no, cells``.

    ``moment`` may depend on the workbook. ``cells`` maps each header to its cell; ``ingest.raw_table``
    turns the rows of one sheet into columns.
    """
    newest = (_committed(spark, root, AUDITS).filter((F.col("status") == "success") & (F.col("exported_at") <= moment))
              .groupBy(*TAB).agg(F.max("exported_at").alias("exported_at")))
    return _committed(spark, root, ROWS).join(newest, [*TAB, "exported_at"], "left_semi")


def landing_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per export and configured sheet: status, the rows readable afterwards, and the changes.

    Rows are compared as bags of their non-empty cells with their headers, so each different row
    becomes two hashes and a count, which meets the count of the tab's landing before.
    """
    audits = _committed(spark, root, AUDITS)
    log = (audits.withColumn("_now", _landed_from(Window.unboundedPreceding, Window.currentRow))
           .withColumn("_next", F.min(F.when(F.col("status") == "success", F.col("exported_at"))).over(
               Window.partitionBy(*TAB).orderBy("exported_at").rowsBetween(1, Window.unboundedFollowing))))
    filled = F.array_sort(F.filter(F.map_entries("cells"), lambda e: e["value"] != ""))
    counts = (_committed(spark, root, ROWS)
              .select(*EXPORT, "sheet", F.xxhash64(filled).alias("h1"), F.xxhash64(F.lit(1), filled).alias("h2"))
              .groupBy(*EXPORT, "sheet", "h1", "h2").agg(F.count(F.lit(1)).alias("n")))
    following = log.filter((F.col("status") == "success") & F.col("_next").isNotNull()).select(*EXPORT, "sheet", "_next")
    none = F.lit(0).cast("bigint")
    both = union_all([
        counts.withColumn("before", none),
        counts.join(following, [*EXPORT, "sheet"]).select("workbook", F.col("_next").alias("exported_at"), "sheet", "h1", "h2",
                                                          none.alias("n"), F.col("n").alias("before"))])
    more = F.col("n") - F.col("before")
    changes = (both.groupBy(*EXPORT, "sheet", "h1", "h2").agg(F.sum("n").alias("n"), F.sum("before").alias("before"))
               .groupBy(*EXPORT, "sheet").agg(F.sum(F.greatest(more, none)).alias("_added"),
                                              F.sum(F.greatest(-more, none)).alias("_removed")))
    return log.join(changes, [*EXPORT, "sheet"], "left").select(
        *EXPORT, "sheet", "status", F.col("_now.exported_at").alias("landed_from"),
        F.coalesce("_now.n_rows", none).alias("n_rows"), F.coalesce("_added", none).alias("n_added"),
        F.coalesce("_removed", none).alias("n_removed"))
