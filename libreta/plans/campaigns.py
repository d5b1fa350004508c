"""Paid-campaign marts: crediting tattoo revenue to campaigns, ROAS and overlap checks.

A campaign covers the days from ``start_date`` to ``end_date`` inclusive,
every day from ``start_date`` when ``end_date`` is NULL, and no day when it
ends before it starts. Each dated, priced tattoo session is credited to at
most one campaign of its workbook whose channel equals its acquisition
channel exactly and covers its date: the latest start, then the smallest ID.

The date-range join is bucketed by month: sessions are first summed per
(workbook, channel, day), campaigns are expanded to the months they cover,
and the two meet on an equi-join of (workbook, channel, month) followed by
a range filter. No side is broadcast, and a long campaign expands to months,
not days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libreta.operators.joins import month_span


def _sessions_by_day(tattoos: DataFrame) -> DataFrame:
    priced = tattoos.filter(F.col("tattoo_date").isNotNull() & F.col("price_clp").isNotNull())
    return (priced.groupBy("workbook", F.col("acquisition_channel").alias("channel"),
                           F.col("tattoo_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_sessions"), F.sum("price_clp").alias("revenue")))


def credited_days(tattoos: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One row per (campaign, day) credited: campaign_id, day, n_sessions, revenue."""
    daily = _sessions_by_day(tattoos).withColumn("month", F.trunc("day", "month"))
    bounds = daily.groupBy("workbook", "channel").agg(F.max("day").alias("_last_day"))
    camps = (campaigns.select("campaign_id", "workbook", "channel", "start_date", "end_date")
             .join(bounds, ["workbook", "channel"], "inner"))
    until = F.least(F.coalesce("end_date", "_last_day"), F.col("_last_day"))
    months = camps.select("campaign_id", "workbook", "channel", "start_date", "end_date",
                          F.explode(month_span(F.col("start_date"), until)).alias("month"))
    covers = (F.col("day") >= F.col("start_date")) & (
        F.col("end_date").isNull() | (F.col("day") <= F.col("end_date")))
    candidates = daily.join(months, ["workbook", "channel", "month"], "inner").filter(covers)
    best = F.max(F.struct(F.col("start_date"), (-F.col("campaign_id")).alias("neg_id"),
                          F.col("n_sessions"), F.col("revenue"))).alias("best")
    chosen = candidates.groupBy("workbook", "channel", "day").agg(best)
    return chosen.select((-F.col("best.neg_id")).alias("campaign_id"), "day",
                         F.col("best.n_sessions").alias("n_sessions"),
                         F.col("best.revenue").alias("revenue_clp"))


def campaign_daily_attribution(tattoos: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Credited sessions and revenue per campaign and day, for trend charts."""
    return credited_days(tattoos, campaigns)


def campaign_roas(tattoos: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return on ad spend per campaign; campaigns with no credited sales show 0.0.

    ``roas`` is credited revenue over spend (NULL when spend is NULL or 0);
    ``profitable`` is ``roas > 1``.
    """
    credited = (credited_days(tattoos, campaigns).groupBy("campaign_id")
                .agg(F.sum("revenue_clp").alias("_rev")))
    out = (campaigns.select("campaign_id", "workbook", "spend_clp")
           .join(credited, "campaign_id", "left")
           .withColumn("revenue_clp", F.coalesce("_rev", F.lit(0.0))))
    roas = F.when(F.col("spend_clp") != 0, F.col("revenue_clp") / F.col("spend_clp"))
    return out.select("campaign_id", "workbook", "spend_clp", "revenue_clp",
                      roas.alias("roas"), (roas > 1).alias("profitable"))


def campaign_overlap_check(campaigns: DataFrame, until: str | dt.date) -> DataFrame:
    """Pairs of campaigns of one workbook and channel sharing covered days, and bad campaigns.

    Coverage counts up to ``until``. Candidate pairs meet on the months they
    both cover; the overlap length is then exact interval arithmetic. A
    campaign ending before it starts appears once with no partner.
    """
    cap = F.lit(until).cast("date")
    c = campaigns.select("campaign_id", "workbook", "channel", "start_date",
                         F.least(F.coalesce("end_date", cap), cap).alias("end_eff"),
                         "end_date")
    valid = c.filter(F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
    months = valid.select("campaign_id", "workbook", "channel", "start_date", "end_eff",
                          F.explode(month_span(F.col("start_date"), F.col("end_eff")))
                          .alias("month"))
    a = months.alias("a")
    b = months.alias("b")
    pairs = (a.join(b, (F.col("a.workbook") == F.col("b.workbook"))
                    & (F.col("a.channel") == F.col("b.channel"))
                    & (F.col("a.month") == F.col("b.month"))
                    & (F.col("a.campaign_id") < F.col("b.campaign_id")))
             .select(F.col("a.campaign_id").alias("campaign_id"),
                     F.col("b.campaign_id").alias("other_campaign_id"),
                     F.col("a.workbook").alias("workbook"), F.col("a.channel").alias("channel"),
                     (F.datediff(F.least("a.end_eff", "b.end_eff"),
                                 F.greatest("a.start_date", "b.start_date")) + 1)
                     .alias("overlap_days"))
             .dropDuplicates(["campaign_id", "other_campaign_id"])
             .filter(F.col("overlap_days") > 0))
    bad = (c.filter(F.col("end_date") < F.col("start_date"))
           .select("campaign_id", F.lit(None).cast("bigint").alias("other_campaign_id"),
                   "workbook", "channel", F.lit(0).alias("overlap_days")))
    return pairs.unionByName(bad)

