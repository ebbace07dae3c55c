"""Helpers that compare a Spark result with a DuckDB reference result as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "store_sales", "store_returns", "web_sales", "web_returns", "catalog_sales", "catalog_returns",
    "customer_dim", "item", "date_dim", "store", "household_demographics", "income_band",
    "customer_address", "customer_demographics", "nation", "region", "supplier", "customer", "part", "orders", "lineitem",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table of ``root`` as a view under its name."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v.quantize(Decimal("0.01"))
    if isinstance(v, dt.datetime):
        return v.isoformat()
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in values)


def compare(spark_df, con, sql: str) -> tuple[list[str], list[str], Counter, Counter]:
    """(spark columns, reference columns, rows only in Spark, rows only in the reference)."""
    rel = con.sql(sql)
    ref_cols = list(rel.columns)
    ref = rows_of(rel.fetchall())
    got = rows_of(tuple(r) for r in spark_df.collect())
    return list(spark_df.columns), ref_cols, got - ref, ref - got
