"""Tables kept current by key, to which changes are only ever added.

A change is written as one new part next to the earlier ones: the full new rows
of every changed key. A row in the table's log then makes the part visible. No
stored file is replaced or deleted, so a job stopped at any point loses nothing,
and the cost of a change follows the number of changed keys. Readers take each
key's rows from the newest part that holds the key. Now and then the current rows
are written as one full part, which bounds the parts a reader needs; older parts
are not read again and can be removed by the storage's own retention rules.

A table has one writer at a time.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.dims import join_null_safe
from tillroll.session import shared_dir
from tillroll.sources.files import read_written

LOG_SCHEMA = "number bigint, folder string, complete boolean"

# Changes after which the current rows are written as one full part.
CHANGES_PER_FULL = 16


def current_parts(spark: SparkSession, path: str) -> list[Row]:
    """The newest full part and the changes since, oldest first; empty before the first write."""
    log = read_written(spark, f"{path}/_parts", LOG_SCHEMA)
    newest = log.where("complete").agg(F.max("number")).first()[0]
    return [] if newest is None else log.where(F.col("number") >= newest).orderBy("number").collect()


def _add_part(spark: SparkSession, path: str, rows: DataFrame, number: int, complete: bool) -> None:
    folder = f"part-{number:08d}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(f"{path}/{folder}")
    entry = spark.createDataFrame([(number, folder, complete)], LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{path}/_parts")


def write_all(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Make ``rows`` the whole content of the table."""
    parts = current_parts(spark, path)
    _add_part(spark, path, rows, parts[-1].number + 1 if parts else 0, complete=True)


def write_changes(
    spark: SparkSession, path: str, rows: DataFrame, keys: list[str], changed: DataFrame | None = None
) -> None:
    """Replace the rows of every key in ``rows`` by the given ones; a null key is a key of its own.

    Keys in ``changed`` lose their stored rows even if ``rows`` has none for
    them. Repeating a change leaves the same rows.
    """
    parts = current_parts(spark, path)
    if not parts:
        write_all(spark, path, rows)
        return
    change = rows.withColumn("_present", F.lit(True))
    if changed is not None:
        gone = changed.select(*keys).withColumn("_present", F.lit(False))
        change = change.unionByName(gone, allowMissingColumns=True)
    _add_part(spark, path, change, parts[-1].number + 1, complete=False)
    if len(parts) >= CHANGES_PER_FULL:
        write_all(spark, path, read_current(spark, path, keys))


def merge_newest(spark: SparkSession, path: str, incoming: DataFrame, keys: list[str], newest_by: list[str]) -> DataFrame:
    """Store the ``incoming`` rows that are new or replace an older one, and return the current rows.

    Both sides hold one row per key. The row with the greater ``newest_by``
    columns stays, so an older delivery merged late never replaces a newer row; on
    equal ones the incoming row does. Only rows that change are written, so
    merging the same rows again writes nothing.
    """
    if not current_parts(spark, path):
        write_all(spark, path, incoming)
        return read_current(spark, path, keys)
    shared_dir(spark)
    columns = incoming.columns
    stored = read_current(spark, path, keys).select(*keys, F.struct(*columns).alias("_stored"))
    newer = F.struct(*newest_by) >= F.struct(*(F.col(f"_stored.{c}") for c in newest_by))
    changed = F.col("_stored").isNull() | (newer & ~F.struct(*columns).eqNullSafe(F.col("_stored")))
    fresh = join_null_safe(incoming, stored, keys, "left").where(changed).select(*columns).checkpoint()
    if not fresh.isEmpty():
        write_changes(spark, path, fresh, keys)
    return read_current(spark, path, keys)


def read_current(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current rows of every key.

    Only the changes are grouped by key; the full part is filtered by their
    keys, which adaptive execution broadcasts while they are few.
    """
    parts = current_parts(spark, path)
    if not parts:
        raise FileNotFoundError(f"nothing written under {path}")
    full = spark.read.parquet(f"{path}/{parts[0].folder}")
    if len(parts) == 1:
        return full
    changes = reduce(
        DataFrame.unionByName,
        [spark.read.parquet(f"{path}/{p.folder}").withColumn("_part", F.lit(p.number)) for p in parts[1:]],
    )
    newest = changes.withColumn("_newest", F.max("_part").over(Window.partitionBy(*keys))).where("_part = _newest")
    kept = join_null_safe(full, changes.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(newest.where("_present").select(*full.columns))
