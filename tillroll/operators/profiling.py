"""Profiling: per column type, counts, mean, deviation, least and greatest value.

Each table is scanned once: one aggregation computes every column's statistics
side by side, and ``inline`` turns that single row into one row per column.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import utc_text
from tillroll.sources.tables import SCHEMAS

PROFILED_TABLES = ["products", "shoppers", "order_headers", "order_items"]

REPORT_COLUMNS = [
    "table_name",
    "column_name",
    "data_type",
    "row_count",
    "null_count",
    "value_count",
    "mean",
    "stddev",
    "min_value",
    "max_value",
]


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        return utc_text(c)
    return c.cast("string")


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """One row per column of ``df`` with its statistics, from a single pass."""
    entries = []
    for field in df.schema.fields:
        c = F.col(field.name)
        numeric = isinstance(field.dataType, (T.IntegerType, T.LongType, T.ShortType, T.DecimalType))
        entries.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.count(c).alias("value_count"),
                (F.avg(c.cast("double")) if numeric else F.lit(None).cast("double")).alias("mean"),
                (F.stddev_samp(c.cast("double")) if numeric else F.lit(None).cast("double")).alias("stddev"),
                _as_text(F.min(c), field.dataType).alias("min_value"),
                _as_text(F.max(c), field.dataType).alias("max_value"),
            )
        )
    stats = df.agg(F.count(F.lit(1)).alias("row_count"), F.array(*entries).alias("cols"))
    return stats.select("row_count", F.inline("cols")).select(
        F.lit(name).alias("table_name"),
        "column_name",
        "data_type",
        "row_count",
        (F.col("row_count") - F.col("value_count")).alias("null_count"),
        "value_count",
        "mean",
        "stddev",
        "min_value",
        "max_value",
    )


def ingest_validation_report(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [column_profile(n, tables[n]) for n in PROFILED_TABLES])


def _validation_sql() -> str:
    parts = []
    for table in PROFILED_TABLES:
        for col, dtype in re.findall(r"(\w+) (decimal\(\d+,\d+\)|\w+)", SCHEMAS[table]):
            numeric = dtype in ("int", "bigint") or dtype.startswith("decimal")
            if dtype == "timestamp":
                lo = f"strftime(timezone('UTC', MIN({col})), '%Y-%m-%d %H:%M:%S.%f')"
                hi = f"strftime(timezone('UTC', MAX({col})), '%Y-%m-%d %H:%M:%S.%f')"
            else:
                lo, hi = f"CAST(MIN({col}) AS VARCHAR)", f"CAST(MAX({col}) AS VARCHAR)"
            mean = f"AVG(CAST({col} AS DOUBLE))" if numeric else "CAST(NULL AS DOUBLE)"
            sd = f"STDDEV_SAMP(CAST({col} AS DOUBLE))" if numeric else "CAST(NULL AS DOUBLE)"
            parts.append(
                f"SELECT '{table}' AS table_name, '{col}' AS column_name, '{dtype}' AS data_type, "
                f"COUNT(*) AS row_count, COUNT(*) - COUNT({col}) AS null_count, COUNT({col}) AS value_count, "
                f"{mean} AS mean, {sd} AS stddev, {lo} AS min_value, {hi} AS max_value FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


INGEST_VALIDATION_REPORT_SQL = _validation_sql()


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each table, repeats included."""
    return reduce(
        DataFrame.unionByName,
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
         for n, df in tables.items()],
    )


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls per column (NaN is not null), one row per table and column."""
    return ingest_validation_report(tables).select("table_name", "column_name", "data_type", "null_count")


ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in PROFILED_TABLES
)

NULL_PROFILE_SQL = (
    "SELECT table_name, column_name, data_type, null_count FROM ("
    + INGEST_VALIDATION_REPORT_SQL
    + ")"
)


def summary_stats(tables: dict[str, DataFrame]) -> DataFrame:
    """A typed ``describe()``: non-null count, mean, sample deviation, least and greatest value per column."""
    return ingest_validation_report(tables).select(
        "table_name",
        "column_name",
        F.col("value_count").alias("count"),
        "mean",
        "stddev",
        F.col("min_value").alias("min"),
        F.col("max_value").alias("max"),
    )


SUMMARY_STATS_SQL = (
    "SELECT table_name, column_name, value_count AS count, mean, stddev, min_value AS min, max_value AS max FROM ("
    + INGEST_VALIDATION_REPORT_SQL
    + ")"
)
