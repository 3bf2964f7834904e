"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in the two columns ``a, b`` of ``links``.

    ``component`` is the smallest id reachable. Each round points the larger
    neighbours of every node, then its smaller ones, at the smallest it knows,
    until nothing changes; paths shorten geometrically. Links with a null end
    and links of an id to itself connect nothing.
    """
    now = saved(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    mark = _mark(now)
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_lowest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = saved(large.distinct(), "links")
        small = large.join(_lowest(large), "u")
        now = small.where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        now = saved(now.unionByName(small.select("u", F.col("low").alias("v"))).distinct(), "links")
        before, mark = mark, _mark(now)
        if mark == before:
            ends = now.select(F.col("u").alias("id"), F.col("v").alias("component"))
            return ends.unionByName(now.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())


def _lowest(links: DataFrame) -> DataFrame:
    """The smallest id around each node; written first, so that the join can split a node with very many links."""
    return saved(links.groupBy("u").agg(F.least("u", F.min("v")).alias("low")), "lowest")


def _mark(links: DataFrame) -> tuple:
    """A fingerprint of a set of links, equal only if nothing changed."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())
