"""Sheet grids: header promotion, blank rows, padding, failures isolated per tab."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from libreta.plans import ingest
from libreta.sources.raw import read_landed
from tests.builders import make_grid

CONFIG_ROWS = [("Arte", 3, ["Nombre", "Fecha", "Precio ($)"])]


@pytest.fixture()
def configs(spark):
    return spark.createDataFrame(CONFIG_ROWS, "sheet string, header_row int, required array<string>")


def _grid(spark, arte_w1, extra=None):
    # Made-up exports: a title row and a blank row above the header.
    tabs = {("w1", "Arte"): arte_w1,
            ("w2", "Arte"): [["Ventas"], [""], ["Nombre", "Fecha", "Precio ($)", "NOMBRE"],
                             ["x", "1/1/2024", "5"]],
            ("w3", "Arte 2025"): [["t"], [""], ["Nombre", "Fecha", "Precio ($)"]]}
    tabs.update(extra or {})
    return make_grid(spark, tabs)


GOOD_W1 = [["Ventas 2024"], ["", ""], ["Fecha", "Nombre", "Precio ($)", "Notas"],
           ["1/1/2024", "Ana", "5,000"],
           [" ", "\t", " ", "　"],
           ["2/1/2024", "Bruno\ncon salto", "7,000", "ok"],
           ["   "]]


def test_audit_statuses(spark, configs):
    audit = {(r["workbook"], r["sheet"]): r for r in ingest.tab_audit(
        _grid(spark, GOOD_W1), ingest.load_configs(configs)).collect()}
    assert audit[("w1", "Arte")]["status"] == "success"
    assert audit[("w1", "Arte")]["n_rows"] == 2
    assert audit[("w2", "Arte")]["status"] == "failed"
    assert "duplicate" in audit[("w2", "Arte")]["error"]
    assert audit[("w3", "Arte")]["status"] == "failed"
    assert audit[("w3", "Arte")]["n_rows"] is None


def test_header_past_the_end_fails(spark, configs):
    grid = _grid(spark, [["Ventas"], ["Nombre", "Fecha", "Precio ($)"]])
    audit = {r["workbook"]: r for r in ingest.tab_audit(
        grid, ingest.load_configs(configs)).collect()}
    assert audit["w1"]["status"] == "failed"


def test_invalid_configs_are_rejected_before_reading(spark):
    bad = spark.createDataFrame([("Arte", 0, ["Nombre"])],
                                "sheet string, header_row int, required array<string>")
    with pytest.raises(ValueError):
        ingest.load_configs(bad)


def test_landing_pads_short_rows_and_keeps_failed_workbooks(spark, configs, tmp_path):
    raw = str(tmp_path / "raw")
    ingest.land_sheet_exports(spark, _grid(spark, GOOD_W1), configs, raw)
    landed = read_landed(spark, f"{raw}/arte").orderBy("row_no").collect()
    assert [r["Nombre"] for r in landed] == ["Ana", "Bruno\ncon salto"]
    assert landed[0]["Notas"] == ""
    # The next export of w1 lacks a required header: its earlier rows stay.
    broken = [["Ventas"], [""], ["Nombre", "Precio ($)"], ["Eva", "1"]]
    ingest.land_sheet_exports(spark, _grid(spark, broken), configs, raw)
    assert read_landed(spark, f"{raw}/arte").count() == 2
    # A valid export with no data rows empties the workbook's table.
    empty = [["Ventas"], [""], ["Nombre", "Fecha", "Precio ($)"], [" "]]
    audit = ingest.land_sheet_exports(spark, _grid(spark, empty), configs, raw)
    assert audit.filter((F.col("workbook") == "w1") & (F.col("status") == "success")).count() == 1
    assert read_landed(spark, f"{raw}/arte").count() == 0


def test_header_drift(spark, configs):
    grid = _grid(spark, GOOD_W1)
    drift = {r["workbook"]: r for r in ingest.header_drift_report(
        grid, ingest.load_configs(configs)).collect()}
    assert drift["w1"]["present"] and drift["w1"]["extra_headers"] == ["Notas"]
    assert drift["w2"]["missing_headers"] == []
    assert drift["w2"]["extra_headers"] == ["NOMBRE"]
    assert drift["w2"]["duplicate_headers"] == []
    assert drift["w3"]["present"] is False and drift["w3"]["missing_headers"] is None


def test_slug_collisions(spark, configs):
    # Made-up sheet names: two that share a slug and one with no letters.
    grid = make_grid(spark, {("w", "Gastos"): [["a"]], ("w", "💸 Gastos"): [["a"]],
                             ("w", "💸"): [["a"]]})
    slugs = {r["sheet"]: (r["slug"], r["collides"]) for r in
             ingest.sheet_slugs(grid, configs).collect()}
    assert slugs["Gastos"] == ("gastos", True)
    assert slugs["💸 Gastos"] == ("gastos", True)
    assert slugs["💸"] == ("", True)
    assert slugs["Arte"] == ("arte", False)


def test_headers_that_differ_in_case_land_together(spark, configs, tmp_path):
    # made-up tabs whose extra headers differ in case or are named like our own columns
    def tab(extra: str) -> list[list[str]]:
        return [["t"], [""], ["Nombre", "Fecha", "Precio ($)", extra], ["Ana", "1/1/2024", "5", extra.upper()]]

    grid = make_grid(spark, {(f"w{i}", "Arte"): tab(extra) for i, extra in enumerate(("Instagram", "instagram", "Workbook"))})
    raw = str(tmp_path / "raw")
    audit = ingest.land_sheet_exports(spark, grid, configs, raw)
    assert {r["status"] for r in audit.collect()} == {"success"}
    rows = {r["workbook"]: r for r in read_landed(spark, f"{raw}/arte").collect()}
    assert rows["w0"]["Instagram"] == rows["w1"]["Instagram"] == "INSTAGRAM"
    assert rows["w2"]["Workbook (tab)"] == "WORKBOOK"
