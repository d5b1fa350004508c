"""Reading CSV exports into grids keeps blank rows, quoted newlines and row numbers."""

from __future__ import annotations

from pyspark.sql import functions as F

from libreta.plans import ingest
from libreta.sources.grids import read_grids


def test_csv_exports_become_grids(spark, tmp_path):
    # Made-up exports of two workbooks; one file is not valid UTF-8.
    (tmp_path / "wb1").mkdir()
    (tmp_path / "wb1" / "Arte.csv").write_text(
        'Ventas 2024\n\n,,\nNombre,Fecha,Precio ($)\nAna,1/1/2024,"5,000"\n'
        '"Bruno\ncon salto",2/1/2024\n   ,\t,\n', encoding="utf-8")
    (tmp_path / "wb2").mkdir()
    (tmp_path / "wb2" / "💸 Gastos.csv").write_text("Fecha,Monto ($)\n1/1/2024,10\n",
                                                     encoding="utf-8")
    (tmp_path / "wb2" / "Arte.csv").write_bytes(b"\xff\xfe\x00bad")
    grid = read_grids(spark, str(tmp_path)).cache()
    arte = {r["row_no"]: r["cells"] for r in
            grid.filter((F.col("workbook") == "wb1") & (F.col("sheet") == "Arte")).collect()}
    assert arte[1] == ["Ventas 2024", "", ""]
    assert arte[2] == ["", "", ""]
    assert arte[5] == ["Ana", "1/1/2024", "5,000"]
    assert arte[6] == ["Bruno\ncon salto", "2/1/2024", ""]
    assert max(arte) == 7
    gastos = grid.filter(F.col("sheet") == "💸 Gastos").count()
    assert gastos == 2
    bad = grid.filter(F.col("error").isNotNull()).collect()
    assert len(bad) == 1 and bad[0]["workbook"] == "wb2"
    configs = spark.createDataFrame([("Arte", 4, ["Nombre", "Fecha", "Precio ($)"])],
                                    "sheet string, header_row int, required array<string>")
    audit = {r["workbook"]: r for r in ingest.tab_audit(
        grid.filter(F.col("error").isNull()), ingest.load_configs(configs)).collect()}
    assert audit["wb1"]["status"] == "success" and audit["wb1"]["n_rows"] == 2
