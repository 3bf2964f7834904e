"""Neighbours and running values along an order of all rows, without a task that holds a whole key.

A window sorts all rows of its partition in one task, which fails for a global
order or a key that holds a large share of all rows. Here the rows are cut into
ranges of the order first. Windows work within each range, and a small table of
one row per range and key carries on what came before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import shared_dir


def in_ranges(df: DataFrame, *order: str | Column, partitions: int | None = None) -> DataFrame:
    """``df`` cut into ranges of ``order``, with the range's number as ``part``.

    Checkpointed, so that the ranges stay the same however often they are read.
    """
    shared_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order).withColumn("part", F.spark_partition_id()).checkpoint()


def with_neighbour(
    ranged: DataFrame, key: str, order: str, value: str, name: str, following: bool = False
) -> DataFrame:
    """Add ``name``: the ``value`` of the row before (or ``following``) with the same ``key``, else null.

    ``ranged`` comes from ``in_ranges`` by ``key`` and ``order``, which tell all
    rows apart; ``value`` is never null.
    """
    within = Window.partitionBy("part", key).orderBy(order)
    near = F.lead(value).over(within) if following else F.lag(value).over(within)
    # The row at each range's end looks into the next range that holds the key. Only keys in several have one.
    edge = F.min_by(value, order) if following else F.max_by(value, order)
    parts = Window.partitionBy(key).orderBy("part")
    edges = ranged.groupBy(key, "part").agg(edge.alias("_edge"))
    across = F.lead("_edge").over(parts) if following else F.lag("_edge").over(parts)
    carried = edges.select(key, "part", across.alias("_carried")).where("_carried IS NOT NULL")
    return (
        ranged.withColumn(name, near)
        .join(carried, [key, "part"], "left")
        .withColumn(name, F.coalesce(name, "_carried"))
        .drop("_carried")
    )


def with_latest(ranged: DataFrame, key: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` up to and including the row among those with the same ``key``.

    ``ranged`` comes from ``in_ranges`` by ``key`` and ``order``. Where values grow
    along the order, this is the latest one. Nulls are passed over.
    """
    within = Window.partitionBy("part", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ends = ranged.groupBy(key, "part").agg(F.max(value).alias("_end"))
    carried = ends.select(key, "part", F.max("_end").over(before).alias("_carried")).where("_carried IS NOT NULL")
    return (
        ranged.withColumn(name, F.max(value).over(within))
        .join(carried, [key, "part"], "left")
        .withColumn(name, F.coalesce(name, "_carried"))
        .drop("_carried")
    )


def with_running_total(ranged: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to and including the row, over all rows.

    ``ranged`` comes from ``in_ranges`` by ``order``, which tells all rows apart;
    ``value`` is never null.
    """
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # One row per range, so a single task can add them up.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("part").agg(F.sum(value).alias("_sum"))
    offsets = sums.select("part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    total = F.sum(value).over(within) + F.col("_before")
    return ranged.join(F.broadcast(offsets), "part").withColumn(name, total).drop("_before")
