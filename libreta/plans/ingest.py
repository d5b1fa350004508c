"""Sheet-grid ingest: catalog, slugs, header drift, and landing tabs as raw text tables.

A grid holds the exported tabs not landed yet, one row per sheet row with
its ``cells`` as an array of text. The tab configs (``sheet_configs``) name
each tab, its 1-based header row and the headers it must have.

Configs are a handful of rows. They are size-checked, validated on the
driver before any grid is read, and then travel inside the plan as literal
arrays, so pairing every workbook with every config is an ``explode`` of a
small literal rather than a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from libreta.functions import NOT_WS, slugify
from libreta.operators.joins import checked_broadcast

CONFIG_MAX_ROWS = 1_000

CONFIG_TYPE = ArrayType(StructType([
    StructField("sheet", StringType()), StructField("header_row", IntegerType()),
    StructField("required", ArrayType(StringType())),
]))


@dataclass(frozen=True)
class SheetConfig:
    sheet: str
    header_row: int
    required: tuple[str, ...]


def load_configs(configs: DataFrame, max_rows: int = CONFIG_MAX_ROWS) -> list[SheetConfig]:
    """Read and validate the tab configs on the driver.

    Raises before any grid is read when the table is larger than
    ``max_rows``, a header row is missing or below 1, or a sheet name
    repeats.
    """
    rows = configs.select("sheet", "header_row", "required").limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"sheet_configs has more than {max_rows} rows")
    seen: set[str] = set()
    out = []
    for r in rows:
        if r["sheet"] is None or r["header_row"] is None or r["header_row"] < 1:
            raise ValueError(f"invalid sheet config: {r.asDict()}")
        if r["sheet"] in seen:
            raise ValueError(f"sheet {r['sheet']!r} is configured twice")
        seen.add(r["sheet"])
        out.append(SheetConfig(r["sheet"], int(r["header_row"]), tuple(r["required"] or ())))
    return out


def configs_literal(configs: list[SheetConfig]) -> Column:
    """The configs as one literal array of structs."""
    return F.array(*[
        F.struct(F.lit(c.sheet).alias("sheet"), F.lit(c.header_row).alias("header_row"),
                 F.array(*[F.lit(h) for h in c.required]).cast("array<string>")
                 .alias("required"))
        for c in configs
    ]).cast(CONFIG_TYPE)


def sheet_catalog(grid: DataFrame) -> DataFrame:
    """Every exported tab with its used range: last row number and widest row."""
    return (grid.groupBy("workbook", "sheet")
            .agg(F.max("row_no").cast("bigint").alias("n_rows"),
                 F.coalesce(F.max(F.size("cells")), F.lit(0)).cast("int").alias("n_cols")))


def sheet_slugs(grid: DataFrame, configs: DataFrame) -> DataFrame:
    """Raw file name of every sheet name, flagging empty slugs and slugs shared by two names."""
    names = grid.select("sheet").unionByName(configs.select("sheet")).distinct()
    slugged = names.withColumn("slug", slugify("sheet"))
    counts = slugged.groupBy("slug").agg(F.count(F.lit(1)).alias("_n"))
    return (slugged.join(counts, "slug")
            .select("sheet", "slug", ((F.col("slug") == "") | (F.col("_n") > 1))
                    .alias("collides")))


def _tabs_by_config(grid: DataFrame, configs: list[SheetConfig],
                    export: tuple[str, ...] = ("workbook",)) -> DataFrame:
    """Every (export, configured sheet) with the tab's last row and header cells."""
    exports = grid.select(*export).distinct()
    pairs = exports.select(*export, F.explode(configs_literal(configs)).alias("c")).select(
        *export, "c.sheet", "c.header_row", "c.required")
    key = [*export, "sheet"]
    wanted = [c.sheet for c in configs]
    tabs = grid.filter(F.col("sheet").isin(wanted))
    stats = tabs.groupBy(*key).agg(F.max("row_no").alias("last_row"))
    header_rows = F.array(*[F.struct(F.lit(c.sheet).alias("s"), F.lit(c.header_row).alias("h"))
                            for c in configs])
    is_header = F.exists(header_rows, lambda x: (x["s"] == F.col("sheet"))
                         & (x["h"] == F.col("row_no")))
    headers = tabs.filter(is_header).select(*key, F.col("cells").alias("header"))
    return pairs.join(stats, key, "left").join(headers, key, "left")


def _sorted_distinct(c: Column) -> Column:
    return F.array_sort(F.array_distinct(c))


def header_drift_report(grid: DataFrame, configs: list[SheetConfig]) -> DataFrame:
    """Per workbook and configured tab: missing, extra and duplicated header cells."""
    t = _tabs_by_config(grid, configs)
    present = F.coalesce(F.col("last_row") >= F.col("header_row"), F.lit(False))
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    dups = F.filter(F.array_distinct(header),
                    lambda x: F.size(F.filter(header, lambda y: y == x)) > 1)
    return t.select(
        "workbook", "sheet", present.alias("present"),
        F.when(present, _sorted_distinct(F.array_except("required", header)))
        .alias("missing_headers"),
        F.when(present, _sorted_distinct(F.array_except(header, "required")))
        .alias("extra_headers"),
        F.when(present, _sorted_distinct(dups)).alias("duplicate_headers"))


def tab_audit(grid: DataFrame, configs: list[SheetConfig],
              export: tuple[str, ...] = ("workbook",)) -> DataFrame:
    """Validate every (workbook, configured tab): status, data rows and the failure reason.

    ``export`` names the columns that tell exports apart, when a workbook has several.

    A tab fails when it is absent, its header row lies past its last row,
    a required header is missing (compared verbatim), or two header cells
    are equal ignoring case (blank ones too). Data rows are the rows after
    the header with a character outside whitespace.
    """
    t = _tabs_by_config(grid, configs, export)
    key = [*export, "sheet"]
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    missing = F.array_sort(F.array_except("required", header))
    lowered = F.transform(header, lambda h: F.lower(h))
    error = (F.when(F.col("last_row").isNull(), F.lit("tab not found"))
             .when(F.col("header_row") > F.col("last_row"),
                   F.format_string("header row %d is past the last row %d",
                                   F.col("header_row"), F.col("last_row")))
             .when(F.size(missing) > 0,
                   F.concat(F.lit("missing required headers: "), F.array_join(missing, ", ")))
             .when(F.size(F.array_distinct(lowered)) < F.size(lowered),
                   F.lit("duplicate headers (ignoring case)")))
    audited = t.select(*key, "header_row", "header", error.alias("error"))
    rows = data_rows(grid, configs).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    ok = F.col("error").isNull()
    return (audited.join(rows, key, "left")
            .select(*key,
                    F.when(ok, "success").otherwise("failed").alias("status"),
                    F.when(ok, F.coalesce("_n", F.lit(0))).cast("bigint").alias("n_rows"),
                    "error", "header"))


def data_rows(grid: DataFrame, configs: list[SheetConfig]) -> DataFrame:
    """The rows of configured tabs below the header that hold a character outside whitespace."""
    header_row = F.element_at(F.map_from_arrays(
        F.array(*[F.lit(c.sheet) for c in configs]),
        F.array(*[F.lit(c.header_row) for c in configs])), F.col("sheet"))
    rows = grid.filter(F.col("sheet").isin([c.sheet for c in configs]))
    has_text = F.exists("cells", lambda c: c.rlike(NOT_WS))
    return rows.filter((F.col("row_no") > header_row) & has_text)


def cells_by_header() -> Column:
    """A map from header to cell, from the columns ``header`` and ``cells``; short rows are padded with ''."""
    width = F.size("header")
    padded = F.concat("cells", F.array_repeat(F.lit(""), F.greatest(width - F.size("cells"),
                                                                     F.lit(0))))
    return F.map_from_arrays("header", F.slice(padded, 1, width))


def landed_rows(grid: DataFrame, audit: DataFrame,
                config: SheetConfig) -> tuple[DataFrame, list[str]]:
    """The data rows of one sheet's successful tabs as a map from header to cell.

    Returns the rows (workbook, row_no, cells map) and the distinct header
    names over all successful tabs of that sheet, the only thing that comes
    back to the driver. Short rows are padded with ''. The good tabs (one
    row per workbook) are broadcast when their count is within bounds, so a
    workbook with a third of the rows is not shuffled into one task.
    """
    sheet = config.sheet
    good = (audit.filter((F.col("sheet") == sheet) & (F.col("status") == "success"))
            .select("workbook", "header"))
    headers = sorted({h for r in good.select(F.explode("header").alias("h")).distinct().collect()
                      for h in [r["h"]]})
    rows = data_rows(grid.filter(F.col("sheet") == sheet), [config])
    joined = rows.join(checked_broadcast(good), "workbook")
    return joined.select("workbook", "row_no", cells_by_header().alias("cells")), headers


OWN_COLUMNS = ("workbook", "row_no", "landing")


def raw_table(rows: DataFrame, headers: list[str]) -> DataFrame:
    """One column per header, plus workbook and the sheet row number.

    Column names ignore case, so headers of different workbooks that differ in case only share
    the column of the first spelling (no tab has both). A header named like one of our own
    columns gets `` (tab)`` added.
    """
    spellings: dict[str, list[str]] = {}
    for h in headers:
        spellings.setdefault(h.lower(), []).append(h)
    return rows.select("workbook", "row_no", *[
        F.coalesce(*[F.col("cells").getItem(h) for h in same])
        .alias(f"{same[0]} (tab)" if name in OWN_COLUMNS else same[0])
        for name, same in spellings.items()])


def audit_output(audit: DataFrame) -> DataFrame:
    return audit.select("workbook", "sheet", "status", "n_rows", "error")


def sheet_slugs_of(spark: SparkSession, configs: list[SheetConfig]) -> dict[str, str]:
    """The raw file name of each configured sheet."""
    slugs = [slugify(F.lit(c.sheet)).alias(f"s{i}") for i, c in enumerate(configs)]
    return dict(zip((c.sheet for c in configs), spark.range(1).select(*slugs).first()))


def land_sheet_exports(spark: SparkSession, grid: DataFrame, configs_df: DataFrame,
                       raw_root: str) -> DataFrame:
    """Validate grids, land every good tab as raw text, and return the audit.

    Each configured sheet lands in a folder of its own for the run,
    ``<raw_root>/<slug>/landing=<version>/``; nothing is overwritten. The audit commits the run: readers of a raw table take,
    per workbook, the newest landing whose tab succeeded, so a failed tab
    keeps the previous data for that workbook, a good empty tab really
    empties it, and a run that dies part way changes nothing readers see.
    """
    from libreta.sources import lake
    from libreta.sources.raw import commit_landing, landing_version

    configs = load_configs(configs_df)
    slug_of = sheet_slugs_of(spark, configs)
    taken: dict[str, int] = {}
    for s in slug_of.values():
        taken[s] = taken.get(s, 0) + 1
    bad_slug = {sheet for sheet, s in slug_of.items() if s == "" or taken[s] > 1}

    audit = tab_audit(grid, configs)
    if bad_slug:
        clash = F.col("sheet").isin(sorted(bad_slug))
        audit = audit.select(
            "workbook", "sheet",
            F.when(clash, "failed").otherwise(F.col("status")).alias("status"),
            F.when(clash, F.lit(None)).otherwise(F.col("n_rows")).cast("bigint").alias("n_rows"),
            F.when(clash, F.lit("sheet name gives an empty or shared file name"))
            .otherwise(F.col("error")).alias("error"),
            "header")
    audit = audit.cache()
    version = landing_version()
    for c in configs:
        if c.sheet in bad_slug:
            continue
        rows, headers = landed_rows(grid, audit, c)
        path = f"{raw_root.rstrip('/')}/{slug_of[c.sheet]}"
        raw_table(rows, headers).write.parquet(f"{path}/landing={version}")
        good = audit.filter((F.col("sheet") == c.sheet) & (F.col("status") == "success"))
        commit_landing(good.select("workbook"), path, version)
    stored = lake.store_table(audit_output(audit), raw_root, "_audit")
    audit.unpersist()
    return stored

