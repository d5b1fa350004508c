"""Column expressions that read the text cells of a sheet.

Every function here takes and returns a :class:`pyspark.sql.Column` and is
built only from Spark's native expressions, so it runs inside whole-stage
codegen on the executors. The one exception is :func:`name_key`, which needs
Unicode decomposition and runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Whitespace as Python's str.isspace() sees it: Unicode White_Space plus the
# four ASCII information separators U+001C-U+001F.
WS = r"[\p{IsWhite_Space}\x1c-\x1f]"
NOT_WS = r"[^\p{IsWhite_Space}\x1c-\x1f]"

# Day-first date with 1-2 digit day and month and a 1-4 digit year other than 0, spaces around.
DATE_RX = r"^\s*(\d{1,2}/\d{1,2}/(?!0+\s*$)\d{1,4})\s*$"

# A signed decimal number with optional fraction and exponent (commas already removed).
AMOUNT_RX = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"

# Chilean thousands written with dots, such as 45.000 or 1.250.000.
DOTTED_RX = r"^\s*\d{1,3}(\.\d{3})+\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Exactly '' becomes NULL; every other text, whitespace included, stays."""
    return F.nullif(_col(c), F.lit(""))


def parse_date(c: Column | str) -> Column:
    """Day-first date; text that names no real day gives NULL.

    Outer spaces are ignored; the year is read as written, so '5/3/24' is
    the year 24. Anything else ('pendiente', ISO dates, '31/02/2024',
    trailing times) is NULL rather than an error. The pattern is matched
    once, since a filter on the date repeats the whole expression.
    """
    return F.try_to_date(F.nullif(F.regexp_extract(_col(c), DATE_RX, 1), F.lit("")), "d/M/y").cast("date")


def is_amount(c: Column | str) -> Column:
    """True when the text, with commas removed, is a signed decimal number."""
    return F.regexp_replace(_col(c), ",", "").rlike(AMOUNT_RX)


def is_malformed_amount(c: Column | str) -> Column:
    """True when the text is neither blank (commas aside) nor a signed decimal number."""
    return (F.regexp_replace(_col(c), ",", "") != "") & ~is_amount(c)


def parse_amount(c: Column | str, strict: bool = True) -> Column:
    """Amount in pesos: commas removed, '' is NULL, a decimal number its value.

    With ``strict`` any other text raises, failing the job before anything is
    written; with ``strict=False`` it gives NULL. The check is explicit, so
    the result does not depend on the session's ANSI setting.
    """
    c = _col(c)
    stripped = F.replace(c, F.lit(","), F.lit(""))
    value = F.nullif(F.regexp_extract(stripped, AMOUNT_RX, 1), F.lit("")).cast("double")
    if strict:
        value = F.when(stripped != "", F.coalesce(
            value, F.raise_error(F.concat(F.lit("malformed amount: '"), c, F.lit("'"))).cast("double")))
    return value


def is_dotted_amount(c: Column | str) -> Column:
    """Amounts written with dot thousands separators, which read as small numbers."""
    return _col(c).rlike(DOTTED_RX)


def has_text(c: Column | str) -> Column:
    """True when the cell holds a character outside whitespace."""
    return _col(c).rlike(NOT_WS)


def slugify(c: Column | str) -> Column:
    """Sheet name to raw file name: letters, digits and words joined by '_'.

    Every character that is not a Unicode letter, digit or whitespace goes
    (so '_', '-' and emoji go), then lower-case, one space per whitespace
    run, trim, and spaces become '_'.
    """
    kept = F.regexp_replace(_col(c), r"[^\p{L}\p{N}\p{IsWhite_Space}\x1c-\x1f]", "")
    collapsed = F.regexp_replace(F.lower(kept), WS + "+", " ")
    return F.replace(F.trim(collapsed), F.lit(" "), F.lit("_"))


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind."""
    return F.regexp_replace(_col(c), rf"^{WS}+|{WS}+$", "")


def rut_normalized(c: Column | str) -> Column:
    """National ID with dots, hyphens and whitespace removed, upper-cased."""
    return F.upper(F.regexp_replace(_col(c), r"[.\-\s]", ""))


def rut_is_valid(c: Column | str) -> Column:
    """True when a RUT has 7-8 digits and a matching modulo-11 check character.

    Digits are weighted 2,3,4,5,6,7,2,3,... from the right; the check is
    11 - sum mod 11, where 11 is '0' and 10 is 'K'.
    """
    n = rut_normalized(c)
    body = F.substring(n, 1, F.length(n) - 1)
    rev = F.reverse(body)
    weighted = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.length(rev), F.lit(1))),
        F.lit(0),
        lambda acc, i: acc + F.coalesce(F.substring(rev, i, 1).try_cast("int"), F.lit(0))
        * (F.lit(2) + (i - 1) % 6),
    )
    dv = F.lit(11) - weighted % 11
    expected = F.when(dv == 11, "0").when(dv == 10, "K").otherwise(dv.cast("string"))
    shaped = n.rlike(r"^\d{7,8}[0-9K]$")
    return shaped & (F.substring(n, -1, 1) == expected)


def rut_key(c: Column | str) -> Column:
    """RUT without its check character, when at least 7 characters remain."""
    n = rut_normalized(c)
    return F.when(F.length(n) >= 8, F.substring(n, 1, F.length(n) - 1))


def phone_key(c: Column | str) -> Column:
    """The last 8 digits of a phone holding at least 8 digits, else NULL."""
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(F.length(digits) >= 8, F.substring(digits, -8, 8))


def email_key(c: Column | str) -> Column:
    """Email trimmed and lower-cased; NULL when empty."""
    return F.nullif(F.lower(strip_ws(c)), F.lit(""))


def instagram_key(c: Column | str) -> Column:
    """Instagram handle trimmed, lower-cased, one leading '@' removed; NULL when empty."""
    return F.nullif(F.regexp_replace(F.lower(strip_ws(c)), r"^@", ""), F.lit(""))


def name_key(c: Column | str) -> Column:
    """Client name folded for matching: NFD without marks, lower-case, one space per run.

    Spark SQL has no Unicode decomposition, so this runs as an Arrow-batched
    pandas UDF. The function is built here, self-contained, so executors
    receive it by value and need not import this package. Apply it to
    distinct names rather than to every ledger row.
    """
    def fold(names: pd.Series) -> pd.Series:
        import unicodedata

        def one(s):
            if s is None:
                return None
            kept = "".join(ch for ch in unicodedata.normalize("NFD", s)
                           if not unicodedata.category(ch).startswith("M"))
            return " ".join(kept.lower().split())
        return names.map(one)

    return F.pandas_udf(fold, StringType())(_col(c))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))

