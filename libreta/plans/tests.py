"""The four declared data tests over the staged models and ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libreta.operators.quality import failing_rows_accepted, failing_rows_not_null
from libreta.plans.ledgers import BUSINESS_LINES, CASHFLOW_TYPES


def ledger_tests(tattoos: DataFrame, sales: DataFrame, cashflow: DataFrame) -> DataFrame:
    """One row per test with its failing-row count and whether it passed.

    Each test is a single global aggregate (partial counts per task), and
    the four one-row results are unioned.
    """
    checks = [
        ("not_null_stage_tattoos_client_name", failing_rows_not_null(tattoos, "client_name")),
        ("not_null_sales_ledger_client_name", failing_rows_not_null(sales, "client_name")),
        ("accepted_values_sales_ledger_business_line",
         failing_rows_accepted(sales, "business_line", BUSINESS_LINES)),
        ("accepted_values_cashflow_ledger_cashflow_type",
         failing_rows_accepted(cashflow, "cashflow_type", CASHFLOW_TYPES)),
    ]
    frames = [df.select(F.lit(name).alias("test_name"),
                        F.col("n_failures").cast("bigint").alias("n_failures"))
              for name, df in checks]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("passed", F.col("n_failures") == 0)
