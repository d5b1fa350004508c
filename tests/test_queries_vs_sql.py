"""Every query with reference SQL returns exactly what the SQL returns.

The SQL runs in DuckDB over the same Parquet tables, written independently
of the DataFrame code, on the smallest tables and on the odd tables (nulls,
repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from libreta import jobs
from libreta.plans import reference_sql
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows

PAIRS = sorted(
    (name[: -len("_SQL")].lower(), name) for name in dir(reference_sql)
    if name.endswith("_SQL") and hasattr(jobs, name[: -len("_SQL")].lower())
)


@pytest.mark.parametrize("query, sql_name", PAIRS, ids=[p[0] for p in PAIRS])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_matches_reference_sql(spark, tables_root, folder, query, sql_name):
    tables = f"{tables_root}/{folder}"
    result = getattr(jobs, query)(spark, tables)
    assert_same_rows(spark_rows(result),
                     duckdb_rows(getattr(reference_sql, sql_name), tables))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landing_audit_matches_reference_sql(spark, tables_root, folder):
    tables = f"{tables_root}/{folder}"
    audit = jobs.land_sheet_exports(spark, tables).select("workbook", "sheet", "status", "n_rows")
    assert_same_rows(spark_rows(audit),
                     duckdb_rows(reference_sql.LAND_SHEET_EXPORTS_STATUS_SQL, tables))


def test_pairs_cover_the_core_models():
    names = {q for q, _ in PAIRS}
    for core in ("stage_tattoos", "sales_ledger", "cashflow_ledger", "monthly_pnl",
                 "dim_clients", "campaign_roas"):
        assert core in names
