"""Comparison helpers: run plain SQL in DuckDB over Parquet tables and compare multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb


def duckdb_rows(sql: str, base_dir: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for name in tables:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def frame_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", x if x is not None else 0) for x in row)


def _sortable(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, ""))
        elif isinstance(x, (int, float)):
            out.append((1, float(x)))
        elif isinstance(x, (datetime.date, datetime.datetime)):
            out.append((2, x.isoformat()))
        else:
            out.append((3, str(x)))
    return tuple(out)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9):
    got = sorted((tuple(_norm(x) for x in r) for r in got), key=_sortable)
    want = sorted((tuple(_norm(x) for x in r) for r in want), key=_sortable)
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        assert all(_close(a, b, rel, abs_tol) for a, b in zip(g, w)), f"{g} != {w}"
