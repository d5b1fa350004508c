"""Client marts: the client dimension, loyalty, churn and acquisition channels.

A client is an exact (workbook, client_name): no trimming, case folding or
normalisation, so the walk-in placeholder 'Cliente de paso' is one client.

All per-client measures come from a two-level aggregation: first by
(workbook, client, date), which collapses same-day sessions map-side and
turns "distinct dates" into a plain count, then by (workbook, client). A
client with a third of a workbook's rows is thus pre-combined in every task
before the shuffle; no step collects a client's rows into one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CLIENT_KEY = ("workbook", "client_name")


def _line_bit() -> Column:
    """One bit per business line, so distinct lines become a bitwise OR."""
    line = F.col("business_line")
    return (F.when(line == "tattoo", 1).when(line == "art", 2).when(line == "makeup", 4)
            .otherwise(8))


def _date_lit(value: str | dt.date) -> Column:
    return F.lit(value).cast("date")


def money_sum(c: Column | str) -> Column:
    """Sum that skips NULL amounts and is 0.0 when nothing is added."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0.0))


def client_days(sales: DataFrame) -> DataFrame:
    """Sales pre-aggregated to one row per (workbook, client, date).

    Undated rows form one NULL-date row per client. ``lines`` is a bitmask
    of the business lines seen that day.
    """
    return (sales.groupBy("workbook", "client_name", "transaction_date")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum("price_clp").alias("revenue"),
                 F.bit_or(_line_bit()).alias("lines")))


def client_summary(sales: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Visit history and spend per client; with ``as_of``, also as seen on that day.

    Columns: first_visit, last_visit, n_transactions, n_visits,
    n_business_lines, revenue_clp and, with ``as_of``, asof_present (the
    client has a row dated on or before ``as_of`` or an undated row),
    asof_last_visit, asof_n_visits and asof_revenue_clp.
    """
    days = client_days(sales)
    d = F.col("transaction_date")
    aggs = [
        F.min(d).alias("first_visit"), F.max(d).alias("last_visit"),
        F.sum("n_rows").alias("n_transactions"), F.count(d).alias("n_visits"),
        F.bit_count(F.bit_or("lines")).cast("bigint").alias("n_business_lines"),
        money_sum("revenue").alias("revenue_clp"),
    ]
    if as_of is not None:
        within = d.isNull() | (d <= _date_lit(as_of))
        aggs += [
            F.max(within).alias("asof_present"),
            F.max(F.when(within, d)).alias("asof_last_visit"),
            F.count(F.when(within, d)).alias("asof_n_visits"),
            money_sum(F.when(within, F.col("revenue"))).alias("asof_revenue_clp"),
        ]
    return days.groupBy(*CLIENT_KEY).agg(*aggs)


def client_contacts(tattoos: DataFrame) -> DataFrame:
    """Acquisition channel and latest contact details per client, from tattoo sessions.

    The channel is the non-empty value on the earliest dated session having
    one (ties: smallest), else the smallest non-empty undated value, else
    'unknown'. Each contact is the non-empty value on the latest dated
    session having one (ties: largest), else the largest undated value.
    ``min``/``max`` over (date, value) structs pick both in one pass.
    """
    d = F.col("tattoo_date")

    def earliest(c: str) -> Column:
        return F.min(F.when(d.isNotNull() & (F.col(c) != ""), F.struct(d, F.col(c))))

    def latest(c: str) -> Column:
        return F.max(F.when(d.isNotNull() & (F.col(c) != ""), F.struct(d, F.col(c))))

    def undated(fn, c: str) -> Column:
        return fn(F.when(d.isNull() & (F.col(c) != ""), F.col(c)))

    contacts = ("client_phone", "client_instagram", "client_email")
    agg = tattoos.groupBy(*CLIENT_KEY).agg(
        earliest("acquisition_channel").alias("_ch"),
        undated(F.min, "acquisition_channel").alias("_ch_u"),
        *[latest(c).alias(f"_{c}") for c in contacts],
        *[undated(F.max, c).alias(f"_{c}_u") for c in contacts],
    )
    return agg.select(
        *CLIENT_KEY,
        F.coalesce(F.col("_ch.acquisition_channel"), F.col("_ch_u"), F.lit("unknown"))
        .alias("acquisition_channel"),
        *[F.coalesce(F.col(f"_{c}.{c}"), F.col(f"_{c}_u")).alias(c) for c in contacts],
    )


DIM_COLUMNS = ["workbook", "client_name", "first_visit", "last_visit", "n_transactions",
               "n_visits", "n_business_lines", "revenue_clp", "acquisition_channel",
               "client_phone", "client_instagram", "client_email"]


def _with_contacts(summary: DataFrame, tattoos: DataFrame) -> DataFrame:
    joined = summary.join(client_contacts(tattoos), list(CLIENT_KEY), "left")
    return joined.withColumn("acquisition_channel",
                             F.coalesce("acquisition_channel", F.lit("unknown")))


def client_profiles(sales: DataFrame, tattoos: DataFrame, as_of: str | dt.date) -> DataFrame:
    """The :func:`client_summary` with ``as_of`` plus channel and contacts: all that the client marts need."""
    return _with_contacts(client_summary(sales, as_of), tattoos)


def dim_clients(sales: DataFrame, tattoos: DataFrame) -> DataFrame:
    """One row per client in the sales ledger with history, spend, channel and contacts.

    Both inputs aggregate to (workbook, client_name) before the join, so the
    join is between two hash-partitioned aggregates and adds no shuffle.
    """
    return _with_contacts(client_summary(sales), tattoos).select(*DIM_COLUMNS)


def loyal_clients(dim: DataFrame, min_visits: int = 5) -> DataFrame:
    """Clients with at least ``min_visits`` distinct visit dates."""
    return dim.filter(F.col("n_visits") >= min_visits)


def _status(days: Column, inactive_days: int) -> Column:
    return (F.when(days.isNull(), "unknown").when(days > inactive_days, "at_risk")
            .otherwise("active"))


def churn_from_summary(summary: DataFrame, as_of: str | dt.date,
                       inactive_days: int = 180) -> DataFrame:
    """Churn rows from a :func:`client_summary` computed with the same ``as_of``."""
    days = F.datediff(_date_lit(as_of), F.col("asof_last_visit"))
    return (summary.filter(F.col("asof_present"))
            .select(*CLIENT_KEY, F.col("asof_last_visit").alias("last_visit"),
                    F.col("asof_n_visits").alias("n_visits"),
                    F.col("asof_revenue_clp").alias("revenue_clp"),
                    days.alias("days_since_last_visit"),
                    _status(days, inactive_days).alias("status")))


def churn_risk(sales: DataFrame, as_of: str | dt.date, inactive_days: int = 180) -> DataFrame:
    """Clients as of ``as_of`` with days since their last visit and a status.

    Only rows dated on or before ``as_of`` (and undated rows) count, so a
    past ``as_of`` replays what the dashboard would have shown then. Status
    is 'at_risk' past ``inactive_days``, 'unknown' with no dated visit, else
    'active'. ``as_of`` is always an argument, never the clock.
    """
    return churn_from_summary(client_summary(sales, as_of), as_of, inactive_days)


def client_lapses(sales: DataFrame, as_of: str | dt.date, inactive_days: int = 180) -> DataFrame:
    """Visits that no other followed within ``inactive_days``, as known on ``as_of``.

    ``lapsed_on`` is the day after those days, and ``returned_on`` the next visit, if any. The window
    spans a client's distinct visit dates, which the calendar bounds.
    """
    visits = (sales.filter(F.col("transaction_date") <= _date_lit(as_of))
              .select(*CLIENT_KEY, F.col("transaction_date").alias("last_visit")).distinct())
    following = F.lead("last_visit").over(Window.partitionBy(*CLIENT_KEY).orderBy("last_visit"))
    return (visits.withColumn("lapsed_on", F.date_add("last_visit", inactive_days + 1))
            .withColumn("returned_on", following)
            .filter((F.col("lapsed_on") <= _date_lit(as_of))
                    & (F.col("returned_on").isNull() | (F.col("returned_on") > F.col("lapsed_on")))))


def channel_performance(sales: DataFrame, tattoos: DataFrame, as_of: str | dt.date,
                        inactive_days: int = 180) -> DataFrame:
    """Per workbook and acquisition channel: clients who return, stay loyal and stay active.

    "Converts" means two or more visits; "stays" means the churn status on
    ``as_of`` is 'active'. Both rates are over all the channel's clients.
    One summary pass yields both the full history and the ``as_of`` view.
    """
    return channels_from_profiles(client_profiles(sales, tattoos, as_of), as_of, inactive_days)


def channels_from_profiles(profiles: DataFrame, as_of: str | dt.date,
                           inactive_days: int = 180) -> DataFrame:
    """Channel rows from :func:`client_profiles` computed with the same ``as_of``."""
    days = F.datediff(_date_lit(as_of), F.col("asof_last_visit"))
    active = F.col("asof_present") & (_status(days, inactive_days) == "active")
    n_clients = F.count(F.lit(1))
    out = profiles.groupBy("workbook", "acquisition_channel").agg(
        n_clients.alias("n_clients"),
        F.count_if(F.col("n_visits") >= 2).alias("n_repeat"),
        F.count_if(F.col("n_visits") >= 5).alias("n_loyal"),
        F.count_if(active).alias("n_active"),
        money_sum("revenue_clp").alias("revenue_clp"),
    )
    return out.select(
        "*",
        F.try_divide(F.col("n_repeat").cast("double"), F.col("n_clients")).alias("repeat_rate"),
        F.try_divide(F.col("n_active").cast("double"), F.col("n_clients")).alias("retention_rate"),
    )


def at_risk_loyal_contacts(sales: DataFrame, tattoos: DataFrame, as_of: str | dt.date,
                           inactive_days: int = 180, min_visits: int = 5) -> DataFrame:
    """Loyal clients (full history) who are at risk on ``as_of``, with contact details."""
    summary = client_profiles(sales, tattoos, as_of)
    days = F.datediff(_date_lit(as_of), F.col("asof_last_visit"))
    keep = (F.col("n_visits") >= min_visits) & F.col("asof_present") & (days > inactive_days)
    return summary.filter(keep).select(
        *CLIENT_KEY, F.col("asof_last_visit").alias("last_visit"),
        days.alias("days_since_last_visit"), F.col("asof_n_visits").alias("n_visits"),
        F.col("asof_revenue_clp").alias("revenue_clp"),
        "client_phone", "client_instagram", "client_email")
