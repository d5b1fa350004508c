"""Rejected exports: found under other names, in other rows and with mistyped headers."""

from __future__ import annotations

from libreta.plans.repair import repair_sheet_exports
from libreta.sources.raw import read_landed
from tests.builders import make_grid

HEADER = ["Nombre", "Fecha", "Precio ($)"]
ROW = ["Ana", "1/1/2024", "5"]


def test_rejected_tabs_land_under_their_configured_names(spark, tmp_path):
    # made-up exports, each with one fault
    grid = make_grid(spark, {
        ("sound", "Arte"): [["t"], HEADER, ROW],
        ("renamed", "Arte 2025"): [["t"], HEADER, ROW, [" "]],
        ("shifted", "Arte"): [["t"], [""], HEADER, ROW, ["Eva"], HEADER],
        ("shifted", "Arte copia"): [["t"], HEADER, ROW],
        ("mistyped", "Arte"): [["t"], ["notas", " precio  ($)", "NOMBRE", "fecha "], ["n", "7", "Leo", "2/1/2024"]],
        ("unclear", "Arte 1"): [["t"], HEADER, ROW],
        ("unclear", "Arte 2"): [["t"], HEADER, ROW],
        ("twice", "Arte"): [["t"], [*HEADER, "nombre"], [*ROW, "x"]],
        ("no data", "Ventas"): [HEADER],
    })
    configs = spark.createDataFrame([("Arte", 2, HEADER)], "sheet string, header_row int, required array<string>")
    out = {r.workbook: tuple(r)[2:] for r in repair_sheet_exports(spark, grid, configs, str(tmp_path)).collect()}
    assert out == {
        "sound": ("sound", "Arte", 2, 1), "renamed": ("repaired", "Arte 2025", 2, 1),
        "shifted": ("repaired", "Arte", 3, 3), "mistyped": ("repaired", "Arte", 2, 1),
        "unclear": ("failed", None, None, None), "twice": ("failed", None, None, None),
        "no data": ("repaired", "Ventas", 1, 0),
    }
    landed = read_landed(spark, f"{tmp_path}/arte").orderBy("workbook", "row_no")
    assert [tuple(r) for r in landed.select("workbook", *[f"`{h}`" for h in HEADER]).collect()] == [
        ("mistyped", "Leo", "2/1/2024", "7"), ("renamed", *ROW), ("shifted", *ROW), ("shifted", "Eva", "", ""),
        ("shifted", *HEADER), ("sound", *ROW)]


def test_an_empty_grid_gives_an_empty_audit(spark, tmp_path):
    grid = make_grid(spark, {("w", "Arte"): [HEADER]}).limit(0)
    configs = spark.createDataFrame([("Arte", 1, HEADER)], "sheet string, header_row int, required array<string>")
    assert repair_sheet_exports(spark, grid, configs, str(tmp_path)).count() == 0
