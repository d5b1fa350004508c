"""What recent months' revenue will come to once sales typed in late have arrived.

Each version of a sheet row counts from its extract day until the next version's. That tells what any
month's revenue was known to be at any age, in one pass over the versions. The growth from each age to
the next, summed over the workbooks and months of the last two years that have reached it, is carried
forward to the months that are still young.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from libreta.functions import utc_date
from libreta.plans.finance import month_of

SHEET_ROW = ("business_line", "workbook", "row_no")
LAST_AGE = 12
LEARNED_MONTHS = 24


def _months(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def _sales_over_time(versions: DataFrame) -> DataFrame:
    """Dated sales with the days ``since`` to ``until`` (exclusive) on which the sheet showed them."""
    day = utc_date("extracted_at")
    following = F.lead(day).over(Window.partitionBy(*SHEET_ROW).orderBy("extracted_at"))
    return (versions.withColumn("since", day).withColumn("until", following)
            .filter("_live AND transaction_date IS NOT NULL AND (until IS NULL OR until > since)")
            .select("workbook", month_of("transaction_date").alias("month"), "price_clp", "since", "until"))


def _shown_on(date: Column) -> Column:
    return (F.col("since") <= date) & (F.col("until").isNull() | (F.col("until") > date))


def growth_to_come(sales: DataFrame, as_of: dt.date) -> list[float]:
    """By age in months: revenue in the end over revenue known at that age. Uses nothing after ``as_of``."""
    now = F.lit(as_of)
    age_now = _months(now) - _months(F.col("month"))
    ages = F.sequence(F.lit(0), F.least(F.col("age_now"), F.lit(LAST_AGE)))
    known = (sales.withColumn("age_now", age_now).filter(F.col("age_now").between(0, LEARNED_MONTHS - 1))
             .withColumn("age", F.explode(ages))
             .filter(_shown_on(F.add_months(now, F.col("age") - F.col("age_now"))))
             .groupBy("age").agg(F.sum("price_clp").alias("all"),
                                 F.sum(F.when(F.col("age") < F.col("age_now"), F.col("price_clp"))).alias("older")))
    sums = {r["age"]: r for r in known.collect()}  # one row for each age
    growth = [1.0] * (LAST_AGE + 1)
    for age in range(LAST_AGE - 1, -1, -1):
        before, after = (sums[a][c] if a in sums else None for a, c in ((age, "older"), (age + 1, "all")))
        growth[age] = growth[age + 1] * (after / before if before and after and before > 0 < after else 1.0)
    return growth


def revenue_nowcast(versions: DataFrame, as_of: dt.date, final_on: dt.date | None = None,
                    n_months: int = 6) -> DataFrame:
    """Known and estimated revenue of the ``n_months`` months up to ``as_of``, by workbook.

    ``versions`` are sales-ledger rows of every extract with ``extracted_at`` and ``_live``. With
    ``final_on``, a later day, ``final_clp`` is the revenue known then, to judge the estimate by. A
    malformed amount counts as none.
    """
    now, day = F.lit(as_of), utc_date("extracted_at")
    sales = _sales_over_time(versions.filter(day <= now))
    age = _months(now) - _months(F.col("month"))
    growth = F.array(*[F.lit(g) for g in growth_to_come(sales, as_of)])
    known = (sales.filter(age.between(0, n_months - 1) & _shown_on(now)).groupBy("workbook", "month")
             .agg(F.coalesce(F.sum("price_clp"), F.lit(0.0)).alias("known_clp")))
    out = known.select(now.alias("as_of"), "workbook", "month", "known_clp",
                       (F.col("known_clp") * F.get(growth, F.least(age, F.lit(LAST_AGE)))).alias("estimated_clp"))
    if final_on is None:
        return out.withColumn("final_clp", F.lit(None).cast("double"))
    later = (_sales_over_time(versions.filter(day <= F.lit(final_on))).filter(_shown_on(F.lit(final_on)))
             .filter(age.between(0, n_months - 1)).groupBy(F.col("workbook").alias("_w"), F.col("month").alias("_m"))
             .agg(F.sum("price_clp").alias("final_clp")))
    return (out.join(later, F.col("workbook").eqNullSafe(F.col("_w")) & (F.col("month") == F.col("_m")), "left")
            .drop("_w", "_m").fillna(0.0, ["final_clp"]))
