"""Edge cases of the text parsers, with ANSI mode on and off."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions import (
    date_from_parts,
    parse_date_lenient,
    parse_date_strict,
    parse_double,
    parse_int,
    parse_money,
)


def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@pytest.mark.parametrize("text,expected", [
    ("37", 37), (" 37 ", 37), ("37.0", 37), ("5.7", 5), ("-5.7", -5), ("+7", 7), ("-0", 0), ("007", 7),
    ("1e2", None), ("3000000000", None), ("n/a", None), ("", None), (" ", None), ("$", None), ("--", None),
    ("99.9.9", None), (".5", None), ("5.", None), (None, None),
])
def test_parse_int(spark, ansi, text, expected):
    assert one_column(spark, [text], parse_int) == [expected]


@pytest.mark.parametrize("text,expected", [
    ("1234.56", Decimal("1234.56")), ("12.345", Decimal("12.35")), ("1.005", Decimal("1.01")),
    ("-0.004", Decimal("0.00")), ("-0.005", Decimal("-0.01")), (" 74.01 ", Decimal("74.01")),
    ("-6.84", Decimal("-6.84")), ("$36.26", None), ("$-9.9", None), ("NULL", None), ("1e2", None),
    ("99999999999999999.99", None), (None, None),
])
def test_parse_money(spark, ansi, text, expected):
    assert one_column(spark, [text], parse_money) == [expected]


def test_parse_double(spark, ansi):
    assert one_column(spark, ["12.5", "medium", " 4.6 ", "NaN", "-1"], parse_double) == [12.5, None, 4.6, None, -1.0]


def test_parse_date_strict(spark, ansi):
    got = one_column(spark, ["2001-03-04", "2001-3-4", "03/04/2001", "2001-02-30", " 2001-03-04", None], parse_date_strict)
    assert got == [dt.date(2001, 3, 4), None, None, None, None, None]


def test_parse_date_lenient(spark, ansi):
    got = one_column(spark, [
        "2001-03-04", "2001-3-4", "2001", "2001-3", "2001-03-04 10:11:12", "2001-03-04T10:11:12Z",
        " 2001-03-04 ", "04.03.2001", "n/a", "", "junk", "2001-02-30", "+2001-03-04", "12001-03-04", None,
    ], parse_date_lenient)
    assert got == [
        dt.date(2001, 3, 4), dt.date(2001, 3, 4), dt.date(2001, 1, 1), dt.date(2001, 3, 1), dt.date(2001, 3, 4),
        dt.date(2001, 3, 4), dt.date(2001, 3, 4), None, None, None, None, None, None, None, None,
    ]


def test_date_from_parts(spark, ansi):
    rows = [("5", "3", "1980"), ("31", "2", "2000"), (None, "3", "1980"), ("5.0", "3", "1980"), ("29", "2", "2000")]
    df = spark.createDataFrame(rows, "d string, m string, y string")
    got = [r[0] for r in df.select(date_from_parts("d", "m", "y")).collect()]
    assert got == [dt.date(1980, 3, 5), None, None, None, dt.date(2000, 2, 29)]
