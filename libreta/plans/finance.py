"""Money marts: monthly revenue, monthly P&L (overall and per line) and seasonality.

Money sums skip NULL amounts and are 0.0 when nothing is added; a zero
denominator gives NULL. Undated rows form a NULL month so every mart
reconciles with its ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from libreta.operators.joins import checked_broadcast
from libreta.plans.clients import money_sum

MONEY = ("revenue_clp", "expense_clp", "withdrawal_clp")
UNALLOCATED = "unallocated"


def month_of(c: Column | str) -> Column:
    """First day of the month of a date; NULL stays NULL."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def fct_revenue(sales: DataFrame) -> DataFrame:
    """Per workbook, month and business line: rows, distinct clients and revenue.

    The one distinct count is planned by Spark as a two-level aggregation
    (by group and client first), so it pre-combines map-side.
    """
    return (sales.groupBy("workbook", month_of("transaction_date").alias("month"),
                          "business_line")
            .agg(F.count(F.lit(1)).alias("n_transactions"),
                 F.count_distinct("client_name").alias("n_clients"),
                 money_sum("price_clp").alias("revenue_clp")))


def _flows(sales: DataFrame, cashflow: DataFrame, line_of_outflow: Column | None,
           keep: tuple[str, ...] = ()) -> DataFrame:
    """Sales and outflows on one narrow schema, ready for a single aggregation."""
    none = F.lit(None).cast("double")
    s_cols = [F.col("workbook"), month_of("transaction_date").alias("month"),
              F.col("price_clp").alias("rev"), none.alias("exp"), none.alias("wd")]
    kind = F.col("cashflow_type")
    c_cols = [F.col("workbook"), month_of("transaction_date").alias("month"), none.alias("rev"),
              F.when(kind == "expense", F.col("amount_clp")).alias("exp"),
              F.when(kind == "withdrawal", F.col("amount_clp")).alias("wd")]
    if line_of_outflow is not None:
        s_cols.append(F.col("business_line"))
        c_cols.append(line_of_outflow.alias("business_line"))
    return sales.select(*s_cols, *keep).unionByName(cashflow.select(*c_cols, *keep))


def _pnl(flows: DataFrame, grain: list[str], *counts: Column) -> DataFrame:
    out = flows.groupBy(*grain).agg(money_sum("rev").alias("revenue_clp"),
                                    money_sum("exp").alias("expense_clp"),
                                    money_sum("wd").alias("withdrawal_clp"), *counts)
    margin = F.col("revenue_clp") - F.col("expense_clp")
    return out.select(
        "workbook", "month", "revenue_clp", "expense_clp", "withdrawal_clp",
        margin.alias("net_margin_clp"),
        (margin - F.col("withdrawal_clp")).alias("net_cash_clp"),
        F.try_divide(margin, F.col("revenue_clp")).alias("margin_ratio"),
        *[c for c in out.columns if c not in ("workbook", "month", *MONEY)],
    )


def monthly_pnl(sales: DataFrame, cashflow: DataFrame) -> DataFrame:
    """Revenue, expenses, withdrawals, net margin and net cash per workbook and month.

    Net margin is revenue less expenses; net cash also subtracts withdrawals;
    the ratio is net margin over revenue. Months with only outflows, and
    the NULL month of undated rows, appear too.
    """
    return _pnl(_flows(sales, cashflow, None), ["workbook", "month"])


def pnl_by_run_date(sales: DataFrame, cashflow: DataFrame) -> DataFrame:
    """The monthly P&L of every ``run_date`` in ledgers that hold several days' states.

    ``n_bad_amounts`` counts the month's rows marked ``malformed``, whose amount is NULL.
    """
    bad = F.sum(F.col("malformed").cast("bigint")).alias("n_bad_amounts")
    flows = _flows(sales, cashflow, None, ("run_date", "malformed"))
    out = _pnl(flows, ["run_date", "workbook", "month"], bad)
    return out.select("run_date", *[c for c in out.columns if c != "run_date"])


def monthly_pnl_by_line(sales: DataFrame, cashflow: DataFrame,
                        business_map: DataFrame) -> DataFrame:
    """The monthly P&L split by business line.

    An outflow's line comes from the business map by exact business text;
    unmatched outflows ('General', '', case variants) are 'unallocated'.
    The map is a lookup of a few rows, broadcast after a size check.
    """
    lookup = checked_broadcast(business_map.select(
        F.col("business").alias("_business"), F.col("business_line").alias("_line")))
    mapped = cashflow.join(lookup, cashflow["business"] == lookup["_business"], "left")
    line = F.coalesce(F.col("_line"), F.lit(UNALLOCATED))
    return _pnl(_flows(sales, mapped, line), ["workbook", "month", "business_line"])


def seasonality(sales: DataFrame) -> DataFrame:
    """Months of the year that are reliably strong or weak across full calendar years.

    Per workbook, only calendar years whose twelve months all lie between
    its first and last sales month, and whose revenue is not zero, count;
    empty months are 0.0. A month's index in a year is 12 x its revenue over
    the year's; ``label`` is 'strong' when the index exceeds 1 in every year,
    'weak' when it is below 1 in every year, else 'mixed'. Sales are added up
    once; all later steps work on the few months of a workbook.
    """
    dated = sales.filter(F.col("transaction_date").isNotNull() & F.col("workbook").isNotNull())
    monthly = (dated.groupBy("workbook", month_of("transaction_date").alias("month"))
               .agg(money_sum("price_clp").alias("revenue")))
    whole = Window.partitionBy("workbook")
    bounded = monthly.withColumn("lo", F.min("month").over(whole)).withColumn("hi", F.max("month").over(whole))
    full = (F.make_date(F.year("month"), F.lit(1), F.lit(1)) >= F.col("lo")) & (
        F.make_date(F.year("month"), F.lit(12), F.lit(1)) <= F.col("hi"))
    years = (bounded.filter(full).groupBy("workbook", F.year("month").alias("year"))
             .agg(F.sum("revenue").alias("year_revenue"),
                  F.map_from_entries(F.collect_list(F.struct(F.month("month"), "revenue"))).alias("by_month"))
             .filter(F.col("year_revenue") != 0))
    indexed = (years.select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_of_year"))
               .withColumn("revenue", F.coalesce(F.col("by_month")[F.col("month_of_year")], F.lit(0.0)))
               .withColumn("idx", F.lit(12.0) * F.col("revenue") / F.col("year_revenue")))
    out = indexed.groupBy("workbook", "month_of_year").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.avg("revenue").alias("avg_revenue_clp"),
        F.avg("idx").alias("seasonal_index"),
        F.min("idx").alias("_lo"), F.max("idx").alias("_hi"))
    label = (F.when(F.col("_lo") > 1, "strong").when(F.col("_hi") < 1, "weak")
             .otherwise("mixed"))
    return out.select("workbook", "month_of_year", "n_years", "avg_revenue_clp",
                      "seasonal_index", label.alias("label"))
