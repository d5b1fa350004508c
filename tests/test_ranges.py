"""Bootstrap ranges against freshly drawn replicates, on made-up sales."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from libreta.plans import ranges, staging
from libreta.plans.ledgers import SALES_SCHEMA
from libreta.sources.tabs import TATTOOS
from tests.builders import make_tab

CAMPAIGNS = ("campaign_id long, workbook string, campaign_name string, channel string, start_date date, "
             "end_date date, spend_clp double")


def _fits(low, high, drawn):
    return (np.mean(drawn < low) <= 0.1 and np.mean(drawn <= low) >= 0.02
            and np.mean(drawn > high) <= 0.1 and np.mean(drawn >= high) >= 0.02)


def test_roas_ranges_cover_new_replicates(spark):
    rng, draws = random.Random(1), np.random.default_rng(2)
    prices = {"Meta Ads": [rng.randrange(10, 90) for _ in range(40)], "TikTok": [500], "Google": []}
    rows = [{"nombre": "Ana", "fecha_tattoo": "5/3/2024", "precio": str(p), "canal_adquisicion": c}
            for c, some in prices.items() for p in some]
    day = dt.date(2024, 3, 1)
    camps = [(k, "wb-test", "c", c, day, None, s) for k, (c, s) in enumerate(
        [("Meta Ads", 500.0), ("TikTok", 400.0), ("Google", 9.0), ("none", None), ("none", 0.0), ("Meta Ads", 1.0)])]
    camps[5] = (5, "other", *camps[5][2:])
    tattoos = staging.stage_tattoos(make_tab(spark, TATTOOS, rows))
    out = {r["campaign_id"]: r for r in ranges.campaign_roas_ranges(tattoos, spark.createDataFrame(camps, CAMPAIGNS)).collect()}
    for k, channel in enumerate(("Meta Ads", "TikTok")):
        drawn = draws.poisson(1, (20_000, len(prices[channel]))) @ np.array(prices[channel]) / camps[k][6]
        assert _fits(out[k]["roas_low"], out[k]["roas_high"], drawn)
    assert [out[k]["verdict"] for k in range(6)] == ["profitable", "unclear", "losing", None, None, "losing"]
    assert (out[2]["roas_low"], out[2]["roas_high"], out[4]["roas_low"]) == (0.0, 0.0, None)


def test_seasonality_ranges_cover_new_replicates(spark):
    rng, draws = random.Random(3), np.random.default_rng(4)
    sales = [(m, float(rng.randrange(20, 80) * (4 if m == 12 else 1))) for m in range(1, 13) for _ in range(12)]
    rows = [("art", "w", i, "Ana", dt.date(2023, m, 5), None, "", None, None, p, "") for i, (m, p) in enumerate(sales)]
    rows += [("art", "w", 900, "Ana", dt.date(2024, 2, 1), None, "", None, None, 1e6, ""),
             ("art", "w", 901, "Ana", None, None, "", None, None, 1e6, ""), ("art", "short", 1, "Eva", dt.date(2024, 2, 1), None, "", None, None, 5.0, "")]
    table = spark.createDataFrame(rows, SALES_SCHEMA)
    first, again = (sorted(map(tuple, ranges.seasonality_ranges(t).collect())) for t in (table, table.repartition(5)))
    assert first == again and len(first) == 12
    month, price = np.array([m for m, _ in sales]), np.array([p for _, p in sales])
    weights = draws.poisson(1, (20_000, len(sales))) * price
    for _, m, n, index, low, high, label in first:
        assert n == 12 and abs(index - 12 * price[month == m].sum() / price.sum()) < 1e-9
        assert _fits(low, high, 12 * weights[:, month == m].sum(axis=1) / weights.sum(axis=1))
    assert first[11][-1] == "strong"


def test_replicates_of_a_large_group_are_summed_in_parts(spark):
    sales = spark.range(1700).selectExpr("if(id < 1600, 'a', 'b') AS g", "id", "cast(id % 7 AS double) AS price")
    sums = ranges.replicate_sums(sales, ["g"], ["id"], "price", replicates=50)
    assert "Generate" not in sums._jdf.queryExecution().optimizedPlan().toString()  # no row per sale and replicate
    price = np.arange(1700) % 7
    for row in sums.collect():
        own = price[:1600] if row["g"] == "a" else price[1600:]
        assert (row["n"], row["revenue"][0], len(row["revenue"])) == (len(own), own.sum(), 51)
        assert abs(np.mean(row["revenue"][1:]) / own.sum() - 1) < 0.1


def test_campaign_sums_do_not_shuffle_a_row_for_each_replicate(spark):
    sales = spark.createDataFrame([(1, 7, 10.0), (1, 8, 5.0), (2, 9, 1.0)], "campaign_id long, row_no long, price double")
    sums = ranges.replicate_sums(sales, ["campaign_id"], ["row_no"], "price", replicates=20)
    rows = {r["campaign_id"]: (r["n"], r["revenue"][0], len(r["revenue"])) for r in sums.collect()}
    assert rows == {1: (2, 15.0, 21), 2: (1, 1.0, 21)} and sums.count() == 2


def test_range_of_each_rows_replicates(spark):
    rows = [(1, [9.0, 5.0, 1.0, 4.0]), (2, [9.0, 7.0]), (3, [9.0]), (4, [9.0, None, 3.0, 2.0])]
    out = ranges._with_range(spark.createDataFrame(rows, "g int, v array<double>"), "v")
    got = {r["g"]: r["_r"] for r in out.collect()}
    for g, values in ((1, [5, 1, 4]), (2, [7]), (4, [3, 2])):
        assert np.allclose(got[g], np.percentile(values, [5, 95]))
    assert got[3] == [None, None]
