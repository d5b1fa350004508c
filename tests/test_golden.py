"""A hand-computed workbook from raw tab versions through to the monthly P&L."""

from __future__ import annotations

import datetime as dt

import pytest

from libreta.plans import finance, ledgers, staging
from libreta.sources.tabs import ART, EXPENSES, MAKEUP, TATTOOS, WITHDRAWALS
from tests.builders import make_tab

T0 = dt.datetime(2024, 1, 6, 6, 0)
T1 = dt.datetime(2024, 5, 9, 6, 0)


@pytest.fixture(scope="module")
def golden(spark):
    # Made-up sheet rows; each dict is one delivered version.
    tattoos = make_tab(spark, TATTOOS, [
        {"row_no": 7, "nombre": "Ana", "fecha_tattoo": "05/01/2024", "precio": "50,000"},
        {"row_no": 8, "nombre": "Ana", "fecha_tattoo": "05/01/2024", "precio": "50,000"},
        {"row_no": 8, "nombre": "Ana", "fecha_tattoo": "05/01/2024", "precio": "50,000"},
        {"row_no": 9, "nombre": "", "fecha_tattoo": " ", "precio": ""},
        {"row_no": 10, "nombre": "Bruno", "fecha_tattoo": "7/2/2024", "precio": "$120.000",
         "extracted_at": T0},
        {"row_no": 10, "nombre": "Bruno", "fecha_tattoo": "7/2/2024", "precio": "120,000",
         "extracted_at": T1},
        {"row_no": 11, "nombre": "Carla", "fecha_tattoo": "31/02/2024", "precio": "30,000"},
        {"row_no": 12, "nombre": "", "fecha_tattoo": "", "precio": "Total"},
        {"row_no": 13, "nombre": "Eva", "fecha_tattoo": "01/01/2024", "precio": "10,000",
         "extracted_at": T0},
        {"row_no": 13, "nombre": "", "fecha_tattoo": "", "precio": "", "extracted_at": T1},
    ])
    art = make_tab(spark, ART, [
        {"nombre": "Ana", "fecha": "20/02/2024", "precio": "200,000"},
        {"nombre": "Diego", "fecha": "21/02/2024", "precio": ""},
    ])
    makeup = make_tab(spark, MAKEUP, [
        {"nombre": "Carla", "fecha": "10/01/2024", "precio": "45.000"},
        {"nombre": " ", "fecha": "11/01/2024", "precio": "10,000"},
    ])
    expenses = make_tab(spark, EXPENSES, [
        {"fecha": "15/01/2024", "monto": "20,000", "negocio": "Tatuajes"},
        {"fecha": "03/03/2024", "monto": "80,000", "negocio": "General"},
        {"fecha": "pendiente", "monto": "5,000", "negocio": "Arte"},
        {"fecha": "", "monto": "999"},
    ])
    withdrawals = make_tab(spark, WITHDRAWALS, [
        {"fecha": "28/02/2024", "monto": "100,000"},
    ])
    t = staging.stage_tattoos(tattoos)
    sales = ledgers.sales_ledger(t, staging.stage_art(art), staging.stage_makeup(makeup))
    cash = ledgers.cashflow_ledger(staging.stage_expenses(expenses),
                                   staging.stage_withdrawals(withdrawals))
    return sales, cash


def test_ledger_sizes(golden):
    sales, cash = golden
    assert sales.count() == 8
    assert cash.count() == 4


def test_monthly_pnl(golden):
    sales, cash = golden
    got = {r["month"]: r for r in finance.monthly_pnl(sales, cash).collect()}
    expected = {
        dt.date(2024, 1, 1): (110045.0, 20000.0, 0.0, 90045.0, 90045.0, 90045 / 110045),
        dt.date(2024, 2, 1): (320000.0, 0.0, 100000.0, 320000.0, 220000.0, 1.0),
        dt.date(2024, 3, 1): (0.0, 80000.0, 0.0, -80000.0, -80000.0, None),
        None: (30000.0, 5000.0, 0.0, 25000.0, 25000.0, 25000 / 30000),
    }
    assert set(got) == set(expected)
    for month, values in expected.items():
        r = got[month]
        row = (r["revenue_clp"], r["expense_clp"], r["withdrawal_clp"], r["net_margin_clp"],
               r["net_cash_clp"], r["margin_ratio"])
        assert row[:5] == values[:5]
        assert (row[5] is None) == (values[5] is None)
        if values[5] is not None:
            assert row[5] == pytest.approx(values[5])


def test_by_line_sums_to_overall(spark, golden):
    sales, cash = golden
    bmap = spark.createDataFrame([("Tatuajes", "tattoo"), ("Arte", "art")],
                                 "business string, business_line string")
    by_line = finance.monthly_pnl_by_line(sales, cash, bmap)
    lines = {r["business_line"] for r in by_line.collect()}
    assert "unallocated" in lines
    total = by_line.groupBy().sum("expense_clp").first()[0]
    assert total == 105000.0


def test_whitespace_name_and_blank_text_kept_apart(golden):
    sales, _ = golden
    rows = sales.collect()
    assert any(r["client_name"] == " " for r in rows)
    art = [r for r in rows if r["business_line"] == "art"]
    assert all(r["location"] is None and r["payment_method"] is None for r in art)
    tattoo = [r for r in rows if r["business_line"] == "tattoo"]
    assert all(r["notes"] == "" for r in tattoo)
