"""Shards of near equal bytes from groups that must stay together.

Groups, such as equal texts, are packed by best fit in decreasing order: the
largest first, each into the bin with the least room that still suffices. Equal
sizes are interchangeable, so the packing needs only the number of groups of
each size. Sizes are rounded up to 12 significant bits, which bounds that table
to some 2,000 rows per power of two at any amount of data; it alone is packed on
the driver. Where each group goes follows from its place in the order of sizes,
which Spark computes.
"""

from __future__ import annotations

import random
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import saved, with_position

SHARDS = 16


class _Node:
    __slots__ = ("key", "weight", "left", "right")

    def __init__(self, key):
        self.key, self.weight, self.left, self.right = key, random.random(), None, None


def _split(node, key):
    """Trees of the keys below ``key`` and of the others."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, rest = _split(node.right, key)
        return node, rest
    rest, node.left = _split(node.left, key)
    return rest, node


def _merge(a, b):
    if a is None or b is None:
        return a or b
    if a.weight > b.weight:
        a.right = _merge(a.right, b)
        return a
    b.left = _merge(a, b.left)
    return b


class Bins:
    """Open bins in a balanced tree (a treap) ordered by the room they have left."""

    def __init__(self):
        self.root = None

    def add(self, room: int, number: int) -> None:
        low, high = _split(self.root, (room, number))
        self.root = _merge(_merge(low, _Node((room, number))), high)

    def tightest(self, size: int) -> tuple[int, int] | None:
        """Take out the bin with the least room of at least ``size``."""
        low, high = _split(self.root, (size, -1))
        node = high
        while node is not None and node.left is not None:
            node = node.left
        if node is not None:
            _, high = _split(high, (node.key[0], node.key[1] + 1))
        self.root = _merge(low, high)
        return node and node.key


def pack(sizes: list[tuple[int, int]], capacity: int, most: int | None = None) -> list[tuple[int, int]] | None:
    """Runs ``(bin, groups)`` that place ``(size, groups)`` rows, sizes descending, in bins of ``capacity``.

    A group larger than the capacity gets a bin of its own. None if more than
    ``most`` bins are needed.
    """
    bins, opened, runs = Bins(), 0, []
    for size, count in sizes:
        while count:
            found = bins.tightest(size)
            if found is None:
                found, opened = (max(capacity, size), opened), opened + 1
                if most is not None and opened > most:
                    return None
            room, number = found
            taken = min(count, room // size)
            runs.append((number, taken))
            bins.add(room - taken * size, number)
            count -= taken
    return runs


def even_pack(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int]]:
    """``pack`` into ``shards`` bins with the least capacity that suffices.

    Groups of more than an even share are set apart first, one in each bin.
    """
    rest, total, alone = [*sizes], sum(size * count for size, count in sizes), 0
    while rest and alone < shards - 1 and rest[0][0] * (shards - alone) >= total:
        size, count = rest[0]
        total, alone = total - size, alone + 1
        rest[:1] = [(size, count - 1)] if count > 1 else []
    runs = [(number, 1) for number in range(alone)]
    if not rest:
        return runs
    low = max(-(-total // (shards - alone)), rest[0][0]) - 1
    high = low + max(rest[0][0], low)
    best = None
    while best is None or high - low > max(1, high >> 16):
        middle = (low + high) // 2 if best is not None else high
        found = pack(rest, middle, shards - alone)
        if found is None:
            low, high = middle, high if best is not None else 2 * high
        else:
            best, high = found, middle
    return runs + [(alone + number, count) for number, count in best]


def _rounded_up(size: str) -> Column:
    unit = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(size)) - 11, F.lit(0)))
    return (F.ceil(F.col(size) / unit) * unit).cast("long")


def sharded(rows: DataFrame, pack_sizes: Callable) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, a number without gaps from 0 in each shard.

    Rows have a positive ``size``, a ``group`` that stays together (null is one,
    too) and a ``doc_id``, which orders a shard's rows within a group.
    ``pack_sizes`` turns ``(size, groups)`` rows, largest first, into runs of
    ``(shard, groups)``: a partial ``pack`` or ``even_pack``.
    """
    rows = saved(rows, "rows")
    groups = saved(rows.groupBy("group").agg(F.sum("size").alias("total")), "groups")
    groups = groups.select("group", _rounded_up("total").alias("total"))
    histogram = groups.groupBy("total").count().collect()
    runs = pack_sizes(sorted(((row[0], row[1]) for row in histogram), reverse=True))
    shards = np.array([shard for shard, _ in runs], np.int32)
    ends = np.cumsum([count for _, count in runs])
    shared = rows.sparkSession.sparkContext.broadcast((shards, ends))

    @F.pandas_udf("int")
    def shard_at(position):
        import pandas as pd

        shards, ends = shared.value
        return pd.Series(shards[np.searchsorted(ends, position, "right")])

    placed = with_position(groups, F.col("total").desc(), "group")
    placed = saved(placed.select(F.col("group").alias("_group"), shard_at("position").alias("shard")), "placed")
    located = rows.join(placed, F.col("group").eqNullSafe(F.col("_group"))).drop("_group")
    ordered = saved(with_position(located, "shard", "group", "doc_id"), "sharded")
    first = ordered.groupBy(F.col("shard")).agg(F.min("position").alias("_first"))
    return ordered.join(F.broadcast(first), "shard").withColumn("slot", F.col("position") - F.col("_first")).drop("_first", "position")


def write_shards(docs: DataFrame, placed: DataFrame, path: str) -> None:
    """Write ``docs`` as one folder per shard, by the ``doc_id, shard`` of ``placed``."""
    located = docs.join(placed.select("doc_id", "shard"), "doc_id")
    located.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def shard_report(spark, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes; equal texts share a shard."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.unhex(F.md5("text")).alias("group"),
    )
    return sharded(sized, lambda sizes: even_pack(sizes, SHARDS)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
