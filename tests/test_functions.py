"""Scalar parsers and normalisers on hand-picked edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from libreta.functions import (
    email_key, has_text, instagram_key, is_dotted_amount, name_key, parse_amount, parse_date,
    phone_key, rut_is_valid, rut_key, slugify,
)


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x"))).first()[0]


@pytest.mark.parametrize("text, expected", [
    ("05/03/2024", dt.date(2024, 3, 5)),
    ("5/3/2024", dt.date(2024, 3, 5)),
    (" 05/03/2024 ", dt.date(2024, 3, 5)),
    ("29/02/2024", dt.date(2024, 2, 29)),
    ("31/02/2024", None),
    ("03/13/2024", None),
    ("2024-03-05", None),
    ("05-03-2024", None),
    ("05/03/2024 10:00", None),
    ("", None),
    ("pendiente", None),
    ("5/3/24", dt.date(24, 3, 5)),
    ("1/1/0", None),
])
def test_parse_date(spark, text, expected):
    assert _one(spark, parse_date, text) == expected


def test_parse_date_matches_its_pattern_once(spark):
    dated = spark.createDataFrame([("5/3/24",), ("5/3/000",)], "d string").select(parse_date("d").alias("d"))
    assert [str(r["d"]) for r in dated.collect()] == ["0024-03-05", "None"]
    assert dated._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract") == 1


@pytest.mark.parametrize("text, expected", [
    ("1,234,567", 1234567.0),
    (" 45,000 ", 45000.0),
    ("-5,000", -5000.0),
    ("45.000", 45.0),
    ("1,5", 15.0),
    ("85,000.5", 85000.5),
    ("+7", 7.0),
    (".5", 0.5),
    ("1e3", 1000.0),
    ("", None),
    (",", None),
])
def test_parse_amount(spark, text, expected):
    assert _one(spark, parse_amount, text) == expected


@pytest.mark.parametrize("text", [" ", "$45,000", "1.234.567", "45d", "NaN", "85 mil", "0x1p3"])
def test_parse_amount_rejects_malformed_text(spark, text):
    with pytest.raises(PySparkException):
        _one(spark, parse_amount, text)
    assert _one(spark, lambda c: parse_amount(c, strict=False), text) is None


def test_dotted_amounts(spark):
    assert _one(spark, is_dotted_amount, "45.000") is True
    assert _one(spark, is_dotted_amount, " 1.250.000 ") is True
    assert _one(spark, is_dotted_amount, "45.5") is False


@pytest.mark.parametrize("text, expected", [
    ("💸 Gastos", "gastos"),
    ("🖋️ Tatuajes", "tatuajes"),
    ("Año  2024", "año_2024"),
    ("a_b-c", "abc"),
    ("💸", ""),
    ("Arte 2025", "arte_2025"),
])
def test_slugify(spark, text, expected):
    assert _one(spark, slugify, text) == expected


def test_whitespace_matches_python(spark):
    # Made-up cells: every whitespace kind Python knows, plus one visible character.
    blanks = [" ", "\t", " ", "　", " ", "\x1c", "\x1f", " ", "\u0085"]
    for b in blanks:
        assert b.isspace()
        assert _one(spark, has_text, b * 3) is False
    assert _one(spark, has_text, " x") is True


@pytest.mark.parametrize("rut, valid", [
    # Made-up national IDs, checked by hand against the modulo-11 rule.
    ("12.345.678-5", True),
    ("12345678-5", True),
    ("123456785", True),
    ("12345678-K", False),
    ("1.000.005-K", True),
    ("1000005k", True),
    ("1234-5", False),
    ("abc", False),
])
def test_rut_check_digit(spark, rut, valid):
    assert _one(spark, rut_is_valid, rut) is valid


def _check_char(digits: str) -> str:
    total = sum(int(d) * (2 + i % 6) for i, d in enumerate(reversed(digits)))
    dv = 11 - total % 11
    return {11: "0", 10: "K"}.get(dv, str(dv))


def test_rut_check_digit_matches_plain_python(spark):
    import random
    rng = random.Random(5)
    rows = []
    for _ in range(400):
        body = str(rng.randrange(1_000_000, 99_999_999))
        good = _check_char(body)
        bad = rng.choice([c for c in "0123456789K" if c != good])
        rows += [(f"{body}-{good}", True), (f"{body}-{bad}", False)]
    df = spark.createDataFrame(rows, "rut string, expected boolean")
    wrong = df.filter(rut_is_valid("rut") != F.col("expected")).count()
    assert wrong == 0


def test_contact_keys(spark):
    assert _one(spark, phone_key, "+56 9 5550 1234") == "55501234"
    assert _one(spark, phone_key, "5550 123") is None
    assert _one(spark, email_key, "  Ana@Example.COM ") == "ana@example.com"
    assert _one(spark, instagram_key, " @@Ana.Tattoo ") == "@ana.tattoo"
    assert _one(spark, rut_key, "12.345.678-5") == "12345678"
    assert _one(spark, rut_key, "123456") is None


def test_name_key_folds_case_accents_and_spacing(spark):
    # Made-up names in the spellings the sheets use.
    forms = ["José  Pérez", "jose perez", " JOSÉ PÉREZ", "José Pérez", "José Pérez"]
    keys = {_one(spark, name_key, f) for f in forms}
    assert keys == {"jose perez"}
