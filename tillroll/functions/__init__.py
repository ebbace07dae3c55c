"""Scalar column functions: typed parsing of raw text."""

from tillroll.functions.parsing import (
    MONEY_TYPE,
    date_from_parts,
    key_number,
    key_text,
    parse_date_lenient,
    parse_date_strict,
    parse_double,
    parse_int,
    parse_money,
)

__all__ = [
    "MONEY_TYPE",
    "date_from_parts",
    "key_number",
    "key_text",
    "parse_date_lenient",
    "parse_date_strict",
    "parse_double",
    "parse_int",
    "parse_money",
]
