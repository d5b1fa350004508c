"""Build small landed tabs and grids inside tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType, IntegerType, StringType, StructField, StructType, TimestampType,
)

from libreta.sources.tabs import TabSpec, tab_schema


def make_tab(spark: SparkSession, spec: TabSpec, rows: list[dict]) -> DataFrame:
    """Rows given as dicts of cells; missing cells are '', meta columns have defaults."""
    base = dt.datetime(2024, 4, 1, 6, 0, 0)
    out = []
    for i, r in enumerate(rows):
        out.append((r.get("workbook", "wb-test"), r.get("row_no", 7 + i),
                    r.get("extracted_at", base), *[r.get(c, "") for c in spec.cells]))
    return spark.createDataFrame(out, tab_schema(spec))


GRID_SCHEMA = StructType([
    StructField("workbook", StringType()), StructField("sheet", StringType()),
    StructField("row_no", IntegerType()), StructField("cells", ArrayType(StringType())),
    StructField("exported_at", TimestampType()),
])


def make_grid(spark: SparkSession, tabs: dict[tuple[str, str], list[list[str]]]) -> DataFrame:
    """Grids from {(workbook, sheet): [row cells, ...]}, numbered from 1."""
    at = dt.datetime(2026, 7, 31, 6, 0, 0)
    rows = [(wb, sheet, i + 1, cells, at)
            for (wb, sheet), grid in tabs.items() for i, cells in enumerate(grid)]
    return spark.createDataFrame(rows, GRID_SCHEMA)
