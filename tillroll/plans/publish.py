"""Atomic publication of outputs that belong together.

Spark's overwrite first deletes the old output and then writes the new one,
so a job stopped halfway leaves readers with nothing or with part of a table.
Here every run writes its tables into fresh ``version=<id>`` folders next to
the earlier ones, and only after all of them are complete appends one row
naming the version to a ``_published`` log. The append is a single committed
file, so readers, who always read the newest logged version, see either the
previous complete set or the new complete set. A rerun after a stop writes a
new version; folders of an unfinished run are never read.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.files import read_written

LOG = "_published"
LOG_SCHEMA = "version string, tables string, published_at timestamp"


def new_version() -> str:
    """A version id that sorts by creation time."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def version_path(base: str, table: str, version: str) -> str:
    return f"{base}/{table}/version={version}"


def write_version(df: DataFrame, base: str, table: str, version: str) -> str:
    """Write one table of a version; the folder must not exist yet."""
    path = version_path(base, table, version)
    df.write.mode("errorifexists").parquet(path)
    return path


def mark_published(spark: SparkSession, base: str, version: str, tables: list[str]) -> None:
    """Append the version to the log, making all its tables visible at once."""
    row = [(version, ",".join(tables), dt.datetime.now(dt.timezone.utc))]
    spark.createDataFrame(row, LOG_SCHEMA).coalesce(1).write.mode(
        "append"
    ).parquet(f"{base}/{LOG}")


def current_version(spark: SparkSession, base: str) -> str | None:
    """The newest published version under ``base``, or None before the first one."""
    log = read_written(spark, f"{base}/{LOG}", LOG_SCHEMA)
    return log.agg(F.max("version")).first()[0]


def read_published(spark: SparkSession, base: str, table: str) -> DataFrame:
    version = current_version(spark, base)
    if version is None:
        raise FileNotFoundError(f"nothing published under {base}")
    return spark.read.parquet(version_path(base, table, version))
