"""Comparing landed records with the table they were loaded into."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.landing import FEEDS


def _values(columns: list[str]) -> Column:
    """One row per column with its name and its value as text."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("landed_value")) for c in columns]
    return F.inline(F.array(*pairs))


def differences(records: DataFrame, table: DataFrame, feed: str) -> DataFrame:
    """Each value of a landed record that no row of the table with the record's key holds, or the key if there is none.

    The feed's first column is the key; records without one are left out. Values
    compare exactly, and null equals null.
    """
    key, *others = (name for name, _ in FEEDS[feed])
    records = records.where(F.col(key).isNotNull())
    # Only the rows with a landed key go through the comparison, each once.
    table = table.select(key, *others).join(records.select(key).distinct(), key, "left_semi").distinct().checkpoint()
    place = ["source_file", "line_no"]
    # Their size is known only by the files they come from, which is too small to choose a broadcast by.
    present = table.select(key).hint("merge")
    missing = records.join(present, key, "left_anti").select(
        *place, F.lit("missing").alias("issue"), F.lit(key).alias("column_name"), F.col(key).alias("landed_value")
    )
    landed = records.join(present, key, "left_semi").select(*place, key, _values(others))
    stored = table.select(key, _values(others)).distinct().toDF("_key", "_name", "_value")
    same = (F.col(key) == F.col("_key")) & (F.col("column_name") == F.col("_name"))
    changed = landed.join(stored, same & F.col("landed_value").eqNullSafe(F.col("_value")), "left_anti")
    found = missing.unionByName(changed.select(*place, F.lit("differs").alias("issue"), "column_name", "landed_value"))
    return found.select(*place, F.lit(feed).alias("feed"), "issue", "column_name", "landed_value")
