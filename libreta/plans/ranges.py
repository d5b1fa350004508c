"""How far a few lucky sales carry a figure: ranges from a Poisson bootstrap.

A replicate counts every sale k times, k being drawn from the Poisson distribution with mean 1,
and computes the figure anew. The draws are hashes of the sale and the replicate's number, so reruns
give the same ranges. Replicate 0 counts every sale once, which is the figure itself. Sales are
brought together by group first, then every task draws and sums all replicates of a few hundred sales at
once; a group of any size is split over tasks, whose sums are added up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from libreta.plans.campaigns import campaign_roas, credited_days
from libreta.plans.clients import money_sum

REPLICATES = 1000
ENDS = (0.05, 0.95)
LEAST_SALES = 5
SALES_AT_ONCE = 500
# chances of at most 0, 1, 2, ... counts; more than 12 have a chance below 1e-10
AT_MOST = [math.exp(-1) * sum(1 / math.factorial(j) for j in range(k + 1)) for k in range(12)]


def _draws(seeds: np.ndarray, replicates: int) -> np.ndarray:
    """How often each sale (row) counts in each replicate (column): xxHash64 of the number, seeded by the sale."""
    number = np.arange(replicates + 1, dtype=np.uint64) * np.uint64(0x9E3779B185EBCA87)
    h = (seeds.astype(np.uint64) + np.uint64(0x27D4EB2F165667C5 + 4))[:, None] ^ number
    h = (h << np.uint64(23) | h >> np.uint64(41)) * np.uint64(0xC2B2AE3D27D4EB4F) + np.uint64(0x165667B19E3779F9)
    h = (h ^ h >> np.uint64(33)) * np.uint64(0xC2B2AE3D27D4EB4F)
    h = (h ^ h >> np.uint64(29)) * np.uint64(0x165667B19E3779F9)
    drawn = ((h ^ h >> np.uint64(32)) >> np.uint64(11)).view(np.int64)
    counts = (drawn >= math.ceil(AT_MOST[0] * 2**53)).view(np.uint8)
    for limit in AT_MOST[1:4]:
        counts += drawn >= math.ceil(limit * 2**53)
    rare = np.nonzero(counts == 4)  # one draw in 50
    counts[rare] += np.searchsorted([math.ceil(x * 2**53) for x in AT_MOST[4:]], drawn[rare], "right").astype(np.uint8)
    counts[:, 0] = 1
    return counts


def replicate_sums(sales: DataFrame, group: list[str], sale: list[str], amount: str,
                   replicates: int = REPLICATES) -> DataFrame:
    """Per group: ``n`` sales and ``revenue``, the sum of ``amount`` in every replicate from 0 on.

    ``sale`` names the columns that identify a sale.
    """
    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), SALES_AT_ONCE):
                part = frame.iloc[at:at + SALES_AT_ONCE]
                new = (part[group] != part[group].shift()).any(axis=1).to_numpy()
                new[0] = True
                starts = np.flatnonzero(new)
                weighed = _draws(part["_seed"].to_numpy(), replicates) * part["_amount"].to_numpy()[:, None]
                yield part[group].iloc[starts].assign(
                    n=np.diff(starts, append=len(part)), revenue=list(np.add.reduceat(weighed, starts, axis=0)))

    rows = sales.select(*group, F.xxhash64(F.xxhash64(*sale)).alias("_seed"), F.col(amount).cast("double").alias("_amount"))
    keys = ", ".join(f"{name} {kind}" for name, kind in rows.select(*group).dtypes)
    parts = rows.hint("rebalance", *group).sortWithinPartitions(*group).mapInPandas(
        sums, f"{keys}, n bigint, revenue array<double>")
    return parts.groupBy(*group).agg(F.sum("n").alias("n"), _added(F.collect_list("revenue")).alias("revenue"))


def _added(arrays: Column) -> Column:
    """The sum of arrays of equal length, element by element."""
    return F.aggregate(F.slice(arrays, 2, F.size(arrays)), F.get(arrays, F.lit(0)),
                       lambda a, b: F.zip_with(a, b, lambda x, y: x + y))


def _with_range(df: DataFrame, values: str) -> DataFrame:
    """Add ``_r``, the 5% and 95% points of the replicates in the array ``values``, without its NULLs.

    Each row's array is sorted by itself, so the replicates never become rows.
    """
    drawn = F.slice(values, 2, F.greatest(F.size(values), F.lit(1)))
    ordered = df.withColumn("_ordered", F.sort_array(F.filter(drawn, lambda x: x.isNotNull())))

    def point(share: float) -> Column:
        at = (F.size("_ordered") - 1) * F.lit(share)
        below, above = F.get("_ordered", F.floor(at).cast("int")), F.get("_ordered", F.ceil(at).cast("int"))
        return below + (above - below) * (at - F.floor(at))

    return ordered.withColumn("_r", F.array(*map(point, ENDS))).drop("_ordered")


def campaign_roas_ranges(tattoos: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return on ad spend per campaign with the range that chance alone explains, and a verdict.

    'profitable' when the whole range is above 1, 'losing' when it is below, else 'unclear'; NULL
    without spend.
    """
    channels = campaigns.select("campaign_id", "workbook", F.col("channel").alias("acquisition_channel"))
    days = credited_days(tattoos, campaigns).select("campaign_id", F.col("day").alias("tattoo_date")).join(
        channels, "campaign_id")
    sold = tattoos.filter("price_clp is not null").select(
        "workbook", "row_no", "acquisition_channel", "tattoo_date", "price_clp").join(
        days, ["workbook", "acquisition_channel", "tattoo_date"])
    sums = replicate_sums(sold, ["campaign_id"], ["workbook", "row_no"], "price_clp")
    ranges = _with_range(sums, "revenue").select("campaign_id", "_r")
    out = campaign_roas(tattoos, campaigns).join(ranges, "campaign_id", "left")

    def end(at: int) -> Column:
        return F.when(F.col("spend_clp") != 0, F.coalesce(F.get("_r", F.lit(at)), F.lit(0.0)) / F.col("spend_clp"))

    verdict = (F.when(F.col("roas").isNull(), None).when(F.col("roas_low") > 1, "profitable")
               .when(F.col("roas_high") < 1, "losing").otherwise("unclear"))
    return out.withColumn("roas_low", end(0)).withColumn("roas_high", end(1)).select(
        "campaign_id", "workbook", "roas", "roas_low", "roas_high", verdict.alias("verdict"))


def _full_years(dated: DataFrame) -> DataFrame:
    """The calendar years of each workbook that lie between its first and last sales month and have revenue."""
    years = dated.groupBy("workbook", F.year("transaction_date").alias("year")).agg(
        money_sum("price_clp").alias("revenue"), F.min("transaction_date").alias("lo"), F.max("transaction_date").alias("hi"))
    whole = Window.partitionBy("workbook")  # one row a year
    first, last = F.trunc(F.min("lo").over(whole), "month"), F.max("hi").over(whole)
    return (years.withColumn("_first", first).withColumn("_last", last)
            .filter((F.make_date("year", F.lit(1), F.lit(1)) >= F.col("_first"))
                    & (F.make_date("year", F.lit(12), F.lit(1)) <= F.col("_last")) & (F.col("revenue") != 0))
            .select("workbook", "year"))


def seasonality_ranges(sales: DataFrame) -> DataFrame:
    """Each month of the year's share of revenue, 1 being average, with its range and a label.

    Uses the full calendar years of a workbook together. 'strong' when the whole range is above 1,
    'weak' when it is below, and 'unclear' otherwise or with fewer than five sales.
    """
    dated = sales.filter(F.col("transaction_date").isNotNull())
    used = dated.filter(F.col("price_clp").isNotNull()).withColumn("year", F.year("transaction_date")).join(
        _full_years(dated), ["workbook", "year"])
    sums = replicate_sums(used.withColumn("m", F.month("transaction_date")), ["workbook", "m"],
                          ["workbook", "business_line", "row_no"], "price_clp")
    books = sums.groupBy("workbook").agg(F.map_from_entries(F.collect_list(F.struct(
        "m", F.struct("n", "revenue")))).alias("sold"), _added(F.collect_list("revenue")).alias("total"))
    each = (books.select("workbook", "total", "sold", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_of_year"))
            .withColumn("month", F.try_element_at("sold", F.col("month_of_year"))))
    revenue = F.coalesce("month.revenue", F.transform("total", lambda _: F.lit(0.0)))
    indexed = each.select("workbook", "month_of_year", F.coalesce("month.n", F.lit(0)).alias("n_sales"), F.zip_with(
        "total", revenue, lambda total, own: F.when(total > 0, 12 * own / total)).alias("index"))
    out = _with_range(indexed.withColumn("month_index", F.get("index", F.lit(0))).filter(
        F.col("month_index").isNotNull()), "index")
    low, high = F.col("_r")[0], F.col("_r")[1]
    label = (F.when(F.col("n_sales") < LEAST_SALES, "unclear").when(low > 1, "strong").when(high < 1, "weak")
             .otherwise("unclear"))
    return out.select("workbook", "month_of_year", "n_sales", "month_index", low.alias("index_low"),
                      high.alias("index_high"), label.alias("label"))
