"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ("products", "customers", "purchases", "purchase_feed", "model_versions",
          "product_embeddings", "customer_embeddings")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, Decimal):
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of_spark(df, digits: int = 6):
    cols = df.columns
    return cols, sorted((tuple(_norm(r[c], digits) for c in cols) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str, digits: int = 6):
    rel = con.sql(sql)
    cols = rel.columns
    return cols, sorted((tuple(_norm(v, digits) for v in row) for row in rel.fetchall()), key=repr)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, con, sql: str, digits: int = 4) -> None:
    """Same columns and the same multiset of rows; floats agree to 1e-6."""
    s_cols, s_rows = rows_of_spark(df, digits)
    d_cols, d_rows = rows_of_sql(con, sql, digits)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    full_s = sorted((tuple(_raw(v) for v in r) for r in df.collect()), key=_key(digits))
    full_d = sorted((tuple(_raw(v) for v in r) for r in con.sql(sql).fetchall()), key=_key(digits))
    for a, b in zip(full_s, full_d):
        assert _close(a, b), (a, b)


def _raw(value):
    if isinstance(value, list):
        return tuple(_raw(v) for v in value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def _key(digits: int):
    return lambda row: repr(tuple(_norm(v, digits) for v in row))
