"""Grouped reports over the ledgers: styles, categories, payment methods, places, tenants.

Grouping text is used verbatim: '' and case or space variants are separate
groups. Money sums skip NULL amounts and are 0.0 when nothing is added; a
zero or NULL denominator gives NULL. Every report is one partial-then-final
aggregation; shares divide by a per-group total computed over the already
aggregated rows, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from libreta.plans.clients import money_sum
from libreta.plans.finance import month_of


def _share(amount: str, total_over: list[str]) -> F.Column:
    total = F.sum(amount).over(Window.partitionBy(*total_over))
    return F.try_divide(F.col(amount), total)


def revenue_by_style(sales: DataFrame) -> DataFrame:
    """Rows, revenue and mean price per workbook, line, style and year."""
    return (sales.groupBy("workbook", "business_line", "style",
                          F.year("transaction_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_transactions"),
                 money_sum("price_clp").alias("revenue_clp"),
                 F.avg("price_clp").alias("avg_price_clp")))


def expense_by_category_month(cashflow: DataFrame) -> DataFrame:
    """Monthly expenses per category and the category's share of the month."""
    agg = (cashflow.filter(F.col("cashflow_type") == "expense")
           .groupBy("workbook", month_of("transaction_date").alias("month"), "category")
           .agg(F.count(F.lit(1)).alias("n_rows"), money_sum("amount_clp").alias("amount_clp")))
    return agg.withColumn("share", _share("amount_clp", ["workbook", "month"]))


def withdrawals_by_reason(cashflow: DataFrame) -> DataFrame:
    """Owner withdrawals per workbook, year and reason (the ledger's category)."""
    return (cashflow.filter(F.col("cashflow_type") == "withdrawal")
            .groupBy("workbook", F.year("transaction_date").alias("year"), "category")
            .agg(F.count(F.lit(1)).alias("n_rows"), money_sum("amount_clp").alias("amount_clp")))


def payment_method_mix(sales: DataFrame) -> DataFrame:
    """Monthly tattoo revenue per payment method and its share of the month."""
    agg = (sales.filter(F.col("business_line") == "tattoo")
           .groupBy("workbook", month_of("transaction_date").alias("month"), "payment_method")
           .agg(F.count(F.lit(1)).alias("n_transactions"),
                money_sum("price_clp").alias("revenue_clp")))
    return agg.withColumn("share", _share("revenue_clp", ["workbook", "month"]))


def revenue_by_comuna(tattoos: DataFrame) -> DataFrame:
    """Sessions, distinct clients and revenue per workbook and client comuna."""
    return (tattoos.groupBy("workbook", "client_comuna")
            .agg(F.count(F.lit(1)).alias("n_sessions"),
                 F.count_distinct("client_name").alias("n_clients"),
                 money_sum("price_clp").alias("revenue_clp")))


def tenant_overview(sales: DataFrame, cashflow: DataFrame) -> DataFrame:
    """One row per workbook: activity span, volumes, revenue and outflows.

    Sales are first reduced per (workbook, client), so distinct clients and
    lines are plain counts and bit ORs in the second level.
    """
    bit = (F.when(F.col("business_line") == "tattoo", 1)
           .when(F.col("business_line") == "art", 2).otherwise(4))
    per_client = (sales.groupBy("workbook", "client_name")
                  .agg(F.count(F.lit(1)).alias("n"), F.min("transaction_date").alias("lo"),
                       F.max("transaction_date").alias("hi"), F.sum("price_clp").alias("rev"),
                       F.bit_or(bit).alias("lines")))
    s = per_client.groupBy("workbook").agg(
        F.min("lo").alias("s_lo"), F.max("hi").alias("s_hi"),
        F.sum("n").alias("n_sales"), F.count(F.lit(1)).alias("n_clients"),
        F.bit_count(F.bit_or("lines")).cast("bigint").alias("n_lines"),
        money_sum("rev").alias("revenue_clp"))
    kind = F.col("cashflow_type")
    c = cashflow.groupBy("workbook").agg(
        F.min("transaction_date").alias("c_lo"), F.max("transaction_date").alias("c_hi"),
        money_sum(F.when(kind == "expense", F.col("amount_clp"))).alias("expense_clp"),
        money_sum(F.when(kind == "withdrawal", F.col("amount_clp"))).alias("withdrawal_clp"))
    out = s.join(c, "workbook", "full")
    return out.select(
        "workbook",
        F.least("s_lo", "c_lo").alias("first_date"), F.greatest("s_hi", "c_hi").alias("last_date"),
        F.coalesce("n_sales", F.lit(0)).cast("bigint").alias("n_sales"),
        F.coalesce("n_clients", F.lit(0)).cast("bigint").alias("n_clients"),
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("revenue_clp", F.lit(0.0)).alias("revenue_clp"),
        F.coalesce("expense_clp", F.lit(0.0)).alias("expense_clp"),
        F.coalesce("withdrawal_clp", F.lit(0.0)).alias("withdrawal_clp"))


def duplicate_session_finder(sales: DataFrame) -> DataFrame:
    """Groups of two or more distinct sheet rows with identical client, date, price and text.

    NULLs group together. Each ledger row is already one sheet row, so exact
    repeats of one version never form a group alone.
    """
    keys = ["workbook", "business_line", "client_name", "transaction_date", "price_clp",
            "description"]
    return (sales.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.array_sort(F.collect_list("row_no")).alias("row_nos"))
            .filter(F.col("n_rows") >= 2))


def late_entry_report(sales: DataFrame, first_capture: DataFrame) -> DataFrame:
    """How late sales reach the sheets: rows, late rows (> 30 days) and worst delay.

    ``first_capture`` holds (business_line, workbook, row_no, captured_on):
    the UTC date of the first version of each sheet row. Delays are capture
    date minus transaction date, negative for bookings entered ahead.
    """
    dated = sales.filter(F.col("transaction_date").isNotNull())
    joined = dated.join(first_capture, ["business_line", "workbook", "row_no"], "left")
    delay = F.datediff("captured_on", "transaction_date")
    return (joined.groupBy("workbook", "business_line",
                           month_of("transaction_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(delay > 30).alias("n_late"),
                 F.max(delay).alias("max_delay_days")))
