"""Test helpers: run reference SQL in DuckDB and compare result sets with Spark's."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np

INPUT_TABLES = ("tattoo_tab", "art_tab", "makeup_tab", "expense_tab", "withdrawal_tab",
                "sheet_grid", "sheet_grid_history", "sheet_configs", "ad_campaigns", "business_map")


def data_dir(sf: str) -> str:
    """The folder of one scale factor under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _sort_text(x) -> str:
    if isinstance(x, float):
        return f"{x:.6g}"
    return str(x)


def _key(row):
    return tuple((x is None, str(type(x).__name__), _sort_text(x)) for x in row)


def normalize(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def assert_same_rows(spark_result, sql_result, rel: float = 1e-9) -> None:
    s_cols, s_rows = spark_result
    d_cols, d_rows = sql_result
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    a, b = normalize(s_rows), normalize(d_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y, rel), f"first differing row:\n spark {x}\n sql   {y}"
