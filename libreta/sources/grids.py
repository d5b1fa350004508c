"""Read exported sheet tabs (CSV files) into grids of text cells, in parallel.

Exports are laid out as ``<root>/<workbook>/<tab name>.csv``. Spark's CSV
reader cannot back a grid: it skips empty lines, turns '' into NULL and cuts
rows to a schema width, while header promotion depends on every record's
position. So each file is read whole with the ``binaryFile`` source and
parsed on the executors by an Arrow-batched function that numbers the
records as it goes. Parallelism comes from the number of files; one file is
one tab, which a spreadsheet bounds in size. An unreadable file becomes one
row with ``error`` set instead of failing the job, so one bad export does
not stop the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType, IntegerType, StringType, StructField, StructType, TimestampType,
)

GRID_SCHEMA = StructType([
    StructField("workbook", StringType()), StructField("sheet", StringType()),
    StructField("row_no", IntegerType()), StructField("cells", ArrayType(StringType())),
    StructField("exported_at", TimestampType()), StructField("error", StringType()),
])


def _parse_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import csv
    import io
    import posixpath
    from urllib.parse import unquote

    for batch in batches:
        out = []
        for path, content, modified in zip(batch["path"], batch["content"],
                                           batch["modificationTime"]):
            parts = unquote(path).rstrip("/").split("/")
            workbook, name = parts[-2], posixpath.splitext(parts[-1])[0]
            try:
                text = bytes(content).decode("utf-8-sig")
                records = list(csv.reader(io.StringIO(text, newline="")))
            except (UnicodeDecodeError, csv.Error) as exc:
                out.append((workbook, name, None, None, modified, f"unreadable export: {exc}"))
                continue
            width = max((len(r) for r in records), default=0)
            for i, rec in enumerate(records, start=1):
                out.append((workbook, name, i, rec + [""] * (width - len(rec)), modified, None))
        yield pd.DataFrame(out, columns=[f.name for f in GRID_SCHEMA.fields])


def read_grids(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """Every CSV export under ``<root>/<workbook>/`` as grid rows.

    Rows are padded to the file's widest record, as the spreadsheet API
    returns them; blank records stay and count toward row numbers. Files are
    spread over tasks by the scan, one file per row of the binary source.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(root)
             .select("path", "content", "modificationTime"))
    return files.mapInPandas(_parse_files, GRID_SCHEMA)
