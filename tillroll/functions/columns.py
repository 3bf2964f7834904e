"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """Quantity times unit price: int x decimal(12,2) gives an exact decimal(23,2).

    Null when either input is null.
    """
    return col_(quantity) * col_(price)


def round_cents(c: str | Column) -> Column:
    """Round a money amount to two decimals, half up (Spark rounds decimals HALF_UP)."""
    return F.round(col_(c), 2)


def money(c: str | Column, precision: int = 33) -> Column:
    """Cast a money amount to ``decimal(precision, 2)``."""
    return col_(c).cast(f"decimal({precision},2)")


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as double; null when the denominator is 0 or null."""
    return F.try_divide(col_(numerator).cast("double"), col_(denominator).cast("double"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    days = F.floor(F.unix_micros(col_(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_text(ts: str | Column) -> Column:
    """An instant as UTC text ``yyyy-MM-dd HH:mm:ss.SSSSSS``, whatever the session time zone."""
    shifted = F.to_utc_timestamp(col_(ts), F.current_timezone())
    return F.date_format(shifted, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def month_start(d: str | Column) -> Column:
    """First day of the date's month (null stays null)."""
    return F.trunc(col_(d), "month")


def week_start(d: str | Column) -> Column:
    """Monday on or before the date."""
    return F.date_trunc("week", col_(d)).cast("date")


def status_is(c: str | Column, value: str) -> Column:
    """True when a status, with surrounding spaces removed and case ignored, equals ``value``."""
    return F.upper(F.trim(col_(c))) == F.lit(value.upper())


def all_not_null(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def any_null(*cols: str) -> Column:
    return ~all_not_null(*cols)


def utc_midnight(d: str | Column) -> Column:
    """The instant at which a calendar date starts in UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(col_(d)).cast("long") * F.lit(86_400))
