"""Multiset comparison of a Spark result with rows from DuckDB or a literal list.

Exact values (text, integers, decimals, dates) must be equal; doubles must agree
to a relative tolerance, since the two engines may sum in different orders.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

REL_TOL = 1e-9
ABS_TOL = 1e-9


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, "nan" if math.isnan(v) else f"{v:.3e}"))
        else:
            key.append((2, repr(v)))
    return key


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(r) for r in rel.fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple]):
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y) and all(_same(p, q) for p, q in zip(x, y)), f"row {x} != {y}"


def assert_matches_sql(df, con, sql: str):
    cols, expected = rows_of_duck(con, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    assert_same_rows(rows_of_spark(df), expected)
