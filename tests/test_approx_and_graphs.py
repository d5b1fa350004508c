"""Approximate queries stay within their error bounds; graph results match brute force."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from libreta import jobs
from libreta.functions import email_key, instagram_key, phone_key, rut_key


def test_distinct_clients_estimate_within_bound(spark, medium):
    est = jobs.approx_distinct_clients_monthly(spark, medium)
    sales = jobs.build_sales(spark, medium).filter(F.col("transaction_date").isNotNull())
    exact = sales.groupBy("workbook", F.trunc("transaction_date", "month").alias("month")).agg(
        F.count_distinct("client_name").alias("exact"), F.count("*").alias("n"))
    rows = est.join(exact, ["workbook", "month"]).collect()
    assert rows
    for r in rows:
        assert abs(r["n_clients_approx"] - r["exact"]) <= max(1, 0.05 * r["exact"])
        assert r["n_clients_approx"] <= r["n_transactions"] == r["n"]


def _rank_ok(values: list[float], q: float, got: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(p - target) <= 0.01 * n for p in positions)


def test_price_quantiles_within_rank_bound(spark, medium):
    got = {r["style"]: r for r in jobs.price_quantiles_by_style(spark, medium).collect()}
    prices = (jobs.staged_tattoos(spark, medium).filter(F.col("price_clp").isNotNull())
              .groupBy("style").agg(F.collect_list("price_clp").alias("p")).collect())
    for r in prices:
        g = got[r["style"]]
        assert g["n_sessions"] == len(r["p"])
        assert _rank_ok(r["p"], 0.5, g["p50_clp"]) and _rank_ok(r["p"], 0.9, g["p90_clp"])


def test_heavy_hitters_rule(spark, small):
    got = {(r["business_line"], r["year"], r["style"]) for r in
           jobs.approx_top_styles(spark, small).collect()}
    sales = jobs.build_sales(spark, small).filter(F.col("transaction_date").isNotNull())
    counts = sales.groupBy("business_line", F.year("transaction_date").alias("year"),
                           "style").count().collect()
    totals: dict = {}
    for r in counts:
        totals[(r[0], r[1])] = totals.get((r[0], r[1]), 0) + r["count"]
    for r in counts:
        share = r["count"] / totals[(r[0], r[1])]
        if share >= 0.05:
            assert (r[0], r[1], r[2]) in got
        if share < 0.04:
            assert (r[0], r[1], r[2]) not in got


def test_identity_resolution_matches_union_find(spark, small):
    got = {(r["workbook"], r["client_name"]): r["person_key"] for r in
           jobs.client_identity_resolution(spark, small).collect()}
    sales = jobs.build_sales(spark, small)
    names = {(r[0], r[1]) for r in sales.select("workbook", "client_name").distinct().collect()
             if r[1] != "Cliente de paso"}
    t = jobs.staged_tattoos(spark, small).filter(F.col("client_name") != "Cliente de paso")
    keyed = t.select("workbook", "client_name",
                     F.array(F.concat(F.lit("rut:"), rut_key("client_rut")),
                             F.concat(F.lit("phone:"), phone_key("client_phone")),
                             F.concat(F.lit("email:"), email_key("client_email")),
                             F.concat(F.lit("ig:"), instagram_key("client_instagram")))
                     .alias("keys")).collect()
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner: dict = {}
    for r in keyed:
        node = (r["workbook"], r["client_name"])
        for k in r["keys"]:
            if k is None:
                continue
            other = owner.setdefault((r["workbook"], k), node)
            a, b = find(node), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    for n in names:
        assert got[n] == find(n)[1]
    assert set(got) == names
