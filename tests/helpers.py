"""Comparison helpers: Spark results against DuckDB statements or brute-force rows."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("order_lines", "return_marks", "people_sheet", "type_overrides", "staged_csv_lines")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck_frames(con, tables: dict) -> duckdb.DuckDBPyConnection:
    """Register pandas frames as views."""
    for name, frame in tables.items():
        con.register(name, frame)
    return con


def norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, round(v, 3)) if isinstance(v, float) else (1, "" if v is None else str(v)) for v in row)


def close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return norm(a) == norm(b)


def rows_of(items) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in items]


def assert_same_rows(got, expected, ordered_by: int | None = None, descending: bool = False):
    """Multiset equality with float tolerance; optionally check order on one column."""
    got, expected = rows_of(got), rows_of(expected)
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = sorted(got, key=_key), sorted(expected, key=_key)
    for x, y in zip(g, e):
        assert len(x) == len(y) and all(close(a, b) for a, b in zip(x, y)), (x, y)
    if ordered_by is not None:
        values = [r[ordered_by] for r in got if r[ordered_by] is not None]
        assert values == sorted(values, reverse=descending)
