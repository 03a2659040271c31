"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _coarse(v):
    """A sort key that ignores float noise below 1e-4."""
    if isinstance(v, float):
        return round(v, 4)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, data_dir: str, sql: str) -> int:
    """Assert the Spark DataFrame equals the SQL result as a multiset of rows (floats within 1e-6)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    a = sorted((tuple(norm(x) for x in r) for r in s_rows), key=lambda r: _key(_coarse(r)))
    b = sorted((tuple(norm(x) for x in r) for r in d_rows), key=lambda r: _key(_coarse(r)))
    if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
        only_s = [r for r in a if not any(_close(r, y) for y in b)][:5]
        only_d = [r for r in b if not any(_close(r, x) for x in a)][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; spark only {only_s}; sql only {only_d}")
    return len(a)
