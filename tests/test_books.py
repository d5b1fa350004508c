"""From exports to books, landings and their history, snapshots and the star schema, on small made-up sheets."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from libreta import jobs
from libreta.plans import books, landings, pipeline, star
from libreta.plans.ledgers import CASHFLOW_SCHEMA, SALES_SCHEMA
from libreta.sources import lake, snapshots
from libreta.sources.raw import read_landed
from tests.builders import GRID_SCHEMA, make_grid

CONFIGS = [("Arte", 2, ["Nombre", "Fecha", "Precio ($)"]), ("💸 Gastos", 2, ["Fecha", "Monto ($)"])]
SALES = [["Ventas"], ["Nombre", "Fecha", "Precio ($)"], ["Ana", "1/2/2024", "5,000"], ["Eva", "3/2/2024", "7,000"], ["", "", "TOTAL"]]
COSTS = [["Gastos"], ["Monto ($)", "Fecha"], ["1,500", "9/2/2024"], ["200", "pendiente"]]


@pytest.fixture()
def configs(spark):
    return spark.createDataFrame(CONFIGS, "sheet string, header_row int, required array<string>")


def _by_month(pnl):
    return {(r["workbook"], str(r["month"])): (r["revenue_clp"], r["expense_clp"], r["n_failed_tabs"]) for r in pnl.collect()}


def test_a_malformed_amount_fails_its_own_tab_only(spark, configs, tmp_path):
    tabs = {("007", "Arte"): SALES, ("007", "💸 Gastos"): COSTS, ("7", "Arte"): SALES, ("7", "💸 Gastos"): COSTS}
    sound = _by_month(books.books_from_exports(spark, make_grid(spark, tabs), configs, str(tmp_path / "sound")))
    assert sound == {(w, m): v for w in ("007", "7")
                     for m, v in (("2024-02-01", (12000.0, 1500.0, 0)), ("None", (0.0, 200.0, 0)))}
    tabs["7", "Arte"] = [*SALES[:3], ["Eva", "3/2/2024", "7 mil"]]
    broken = _by_month(books.books_from_exports(spark, make_grid(spark, tabs), configs, str(tmp_path / "broken")))
    assert broken == sound | {("7", "2024-02-01"): (0.0, 1500.0, 1), ("7", "None"): (0.0, 200.0, 1)}
    audit = lake.read_committed(spark, str(tmp_path / "broken"), "books_audit")
    assert [(r["workbook"], r["sheet"], r["error"]) for r in audit.filter("status = 'failed'").collect()] == [
        ("7", "Arte", books.MALFORMED)]
    assert spark.table("exports_sales_ledger").count() == 2
    assert {r["workbook"] for r in read_landed(spark, str(tmp_path / "sound/raw/arte")).collect()} == {"007", "7"}


def test_no_good_tab_gives_no_books(spark, configs, tmp_path):
    grid = make_grid(spark, {("w", "Otra"): [["x"]]})
    assert books.books_from_exports(spark, grid, configs, str(tmp_path)).count() == 0


def _exports(spark, *tabs):
    rows = [("w", "Arte", i + 1, cells, dt.datetime(2026, 7, day)) for day, grid in tabs for i, cells in enumerate(grid)]
    return spark.createDataFrame(rows, GRID_SCHEMA)


def test_landings_stay_readable_and_land_once(spark, configs, tmp_path):
    root = str(tmp_path)
    moved = [["Ventas"], ["Fecha", "Precio ($)", "Nombre", ""], ["3/2/2024", "7,000", "Eva", ""], *[["1/2/2024", "5,000", "Ana"]] * 2]
    first, failed, last = (1, SALES), (2, [["Ventas"], ["Nombre"], ["Ana"]]), (3, moved)
    landings.land_exports(spark, _exports(spark, first, failed), configs, root)
    for _ in range(2):  # exports that landed before are skipped
        landings.land_exports(spark, _exports(spark, first, failed, last), configs, root)
    history = landings.landing_history(spark, root).filter("sheet = 'Arte'").orderBy("exported_at").collect()
    assert [(r["status"], r["landed_from"].day, r["n_rows"], r["n_added"], r["n_removed"]) for r in history] == [
        ("success", 1, 3, 3, 0), ("failed", 1, 3, 0, 0), ("success", 3, 3, 1, 1)]
    for day, names in ((1, ["", "Ana", "Eva"]), (2, ["", "Ana", "Eva"]), (3, ["Ana", "Ana", "Eva"])):
        rows = landings.rows_as_of(spark, root, F.lit(dt.datetime(2026, 7, day))).collect()
        assert sorted(r["cells"]["Nombre"] for r in rows) == names


def test_keys_last_when_clients_are_added(spark, tmp_path):
    def ledger(names):
        rows = [("art", "w", i, name, None, None, style, None, None, 5.0, "") for i, (name, style) in enumerate(names)]
        return spark.createDataFrame(rows, SALES_SCHEMA)

    def build(names):
        sales = ledger(names)
        return star.build_star(sales, sales.select("workbook", "client_name").distinct(), str(tmp_path))

    old = [("Ana", "x"), ("ana", ""), ("Ana ", "x"), ("Ana", "X"), ("José", "x"), ("José", "x")]
    before, after = build(old), build([("Zoe", "new"), *old[::-1], ("Aaron", "x")])
    for table, key, members in (("clients", "client_key", ("client_name",)), ("services", "service_key", ("style",))):
        one, two = ({tuple(r[m] for m in members): r[key] for r in getattr(s, table).collect()} for s in (before, after))
        assert one.items() <= two.items() and len(set(two.values())) == len(two) > len(one)
    joined = after.sales.join(after.clients, "client_key").join(after.services, "service_key")
    assert sorted((r["client_name"], r["style"]) for r in joined.collect()) == sorted([("Zoe", "new"), *old, ("Aaron", "x")])
    assert build(old).clients.count() == 5


def test_star_of_the_sales_tabs_keeps_every_name(spark, odd, tmp_path):
    facts = jobs.sales_star_schema(spark, odd, str(tmp_path))
    back = (facts.join(lake.read_committed(spark, str(tmp_path), "dim_client").drop("workbook"), "client_key")
            .join(lake.read_committed(spark, str(tmp_path), "dim_service").drop("business_line"), "service_key"))
    columns = ["business_line", "workbook", "row_no", "client_name", "style"]
    ledger = jobs.build_sales(spark, odd).select(columns)
    assert back.count() == ledger.count() and back.select(columns).exceptAll(ledger).isEmpty()


def test_the_last_snapshot_gives_the_current_pnl(spark, small):
    last = jobs.pnl_from_snapshots(spark, small).filter("run_date = date'2026-07-31'").drop("run_date", "n_bad_amounts")
    now = jobs.build_monthly_pnl(spark, small)
    keys = ["workbook", "month"]
    assert last.count() == now.count() and last.select(keys).exceptAll(now.select(keys)).isEmpty()
    totals = [F.round(F.sum(c)).alias(c) for c in ("revenue_clp", "expense_clp", "withdrawal_clp")]
    assert last.agg(*totals).first() == now.agg(*totals).first()


def test_empty_ledgers_and_snapshots_can_be_read_back(spark, tmp_path):
    sales, cash = spark.createDataFrame([], SALES_SCHEMA), spark.createDataFrame([], CASHFLOW_SCHEMA)
    assert pipeline.write_partitioned_ledgers(sales, cash, str(tmp_path / "ledgers")).count() == 0
    for day in ("2026-07-30", "2026-07-31"):
        snapshots.write_snapshot(sales.withColumn("tab", F.lit("t")), str(tmp_path / "days"), day, ["tab"])
    assert snapshots.read_snapshots(spark, str(tmp_path / "days"), "2026-07-31").count() == 0
