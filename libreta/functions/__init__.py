"""Column expressions for sheet text: dates, amounts, slugs, names and contact keys."""

from libreta.functions.text import (
    AMOUNT_RX,
    DATE_RX,
    DOTTED_RX,
    NOT_WS,
    WS,
    blank_to_null,
    email_key,
    has_text,
    instagram_key,
    is_amount,
    is_dotted_amount,
    is_malformed_amount,
    name_key,
    parse_amount,
    parse_date,
    phone_key,
    rut_is_valid,
    rut_key,
    rut_normalized,
    slugify,
    strip_ws,
    utc_date,
)

__all__ = [
    "AMOUNT_RX", "DATE_RX", "DOTTED_RX", "NOT_WS", "WS", "blank_to_null", "email_key",
    "has_text", "instagram_key", "is_amount", "is_dotted_amount", "is_malformed_amount", "name_key",
    "parse_amount", "parse_date", "phone_key", "rut_is_valid", "rut_key", "rut_normalized", "slugify",
    "strip_ws", "utc_date",
]
