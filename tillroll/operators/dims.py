"""Joining small dimension tables.

The product catalogue does not grow with order volume, but a product such as a
best seller can sit on a tenth of all lines, which would put that much data in
one task of a shuffle join. Broadcasting the catalogue avoids the shuffle of the
fact side entirely. The broadcast is only requested after the dimension's row
count has been checked against a bound; above it the join stays a shuffle join
and adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast to every executor.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``dim`` with a broadcast hint when it has at most ``max_rows`` rows.

    Only call this on a table scan or a cheap derivation of a small one: the
    check is a ``count()``, which Parquet answers from file metadata for a
    plain scan.
    """
    rows = dim.count()
    return F.broadcast(dim) if rows <= max_rows else dim


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where a null key matches a null key (``<=>``).

    Groups in this library keep null as a value of its own, so joining a
    per-group result back to its rows needs null-safe equality. The right
    side's keys are renamed first, so self-joins stay unambiguous.
    """
    renamed = right.select(
        *[F.col(c).alias(f"__key_{c}") if c in keys else F.col(c) for c in right.columns]
    )
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__key_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"__key_{k}" for k in keys])
