"""Mixing text sources to target weights by copying or leaving out whole documents.

Each source gets a target number of words. A document's expected number of
copies is its source's target divided by the source's size; its whole part is
certain and the rest a probability. Probabilities are rounded in pairs (pivotal
sampling): two documents of a source pass words to each other at random until
one of them is taken or left out, and the other meets the next. Small blocks do
this on their own, and a tree of blocks combines what they leave open. The last
document of a source may be a long one; others are then turned to make up for
it. Only ids and numbers are shuffled, never texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import saved, with_position
from tillroll.llm.words import word_count
from tillroll.operators.prefix import in_ranges, with_running_total

# Weights of the sources in order of their names, repeated as often as needed.
WEIGHTS = (1, 2, 3)
# No source and no document counts more than this many times.
MOST_COPIES = 3
# Rows that one block of the tree pairs.
BLOCK = 64
# What is kept of a row once it is taken or left out.
WHOLE = ("place", "row_id", "size", "extra")


def targets(sizes: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, target`` for ``source, size`` rows.

    The targets share the words of all sources by weight. One that exceeds
    ``most`` times its source's size stops there, and the others share the rest
    by weight. Weights follow the order of the sources' names by code point,
    null last.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_position(totals, F.col("source").asc_nulls_last(), name="place")
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    weight = cycle[(F.col("place") % len(weights)).cast("int")].alias("weight")
    weighted = saved(ranked.select("source", "source_size", weight), "sources")
    limit = F.col("source_size") * float(most)
    per_weight, capped = 0.0, -1
    while True:
        full = F.col("weight") * per_weight > limit
        row = weighted.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(full, limit)).alias("fixed"),
            F.sum(F.when(~full, F.col("weight"))).alias("open"),
            F.count(F.when(full, 1)).alias("capped"),
        ).first()
        if row.capped == capped or not row.open:
            break
        capped = row.capped
        per_weight = ((row.total or 0) - (row.fixed or 0.0)) / row.open
    return weighted.select("source", "source_size", F.least(F.col("weight") * per_weight, limit).alias("target"))


def _transfer(state: Column, row: Column) -> Column:
    """Move words at random between the open row and ``row`` until one of them is whole; the other stays open.

    Both keep the words they hold together. The chances of the two directions
    are such that each row's expected words stay as they were.
    """
    a, b = state["open"], row
    held = a["held"] + b["held"]
    to_a = F.least(a["size"] - a["held"], b["held"])
    to_b = F.least(a["held"], b["size"] - b["held"])
    rises = _chance(a["hash"], b["hash"]) * (to_a + to_b) < to_b
    a_ends = F.when(rises, held >= a["size"]).otherwise(held <= b["size"])
    # The row that gains ends full, or the one that loses ends empty.
    extra = a_ends == rises
    ended = F.when(a_ends, a).otherwise(b)
    rest = F.when(a_ends, b).otherwise(a)
    left = F.greatest(F.lit(0.0), held - F.when(extra, ended["size"]).otherwise(0.0))
    whole = F.struct(*(ended[c].alias(c) for c in WHOLE[:-1]), extra.alias("extra"))
    return F.struct(rest.withField("held", left).alias("open"), F.concat(state["whole"], F.array(whole)).alias("whole"))


def _chance(*values: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(1 << 53)


def _paired(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows made whole, with ``extra``, and the one row of each source that stays open.

    Blocks of ``BLOCK`` rows leave one open row each, and these form the blocks
    of the next level, up to one block for each source.
    """
    row_id = rows.schema["row_id"].dataType.simpleString()
    none = F.array().cast(f"array<struct<place:bigint,row_id:{row_id},size:double,extra:boolean>>")
    most = rows.agg(F.max("place")).first()[0] or 0
    whole, level = [], rows.withColumn("block", F.col("place"))
    while True:
        block = F.floor(F.col("block") / BLOCK).alias("block")
        row = F.struct("place", "row_id", "size", "hash", "held")
        blocks = level.groupBy("source", block).agg(F.sort_array(F.collect_list(row)).alias("rows"))
        start = F.struct(F.col("rows")[0].alias("open"), none.alias("whole"))
        state = F.aggregate(F.slice("rows", 2, BLOCK), start, _transfer)
        done = saved(blocks.select("source", "block", state.alias("state")), "paired")
        whole.append(done.select("source", F.inline("state.whole")))
        level = done.select("source", "block", "state.open.*")
        most //= BLOCK
        if not most:
            return reduce(DataFrame.unionByName, whole), level


def _nearest_choice(last: DataFrame, whole: DataFrame) -> DataFrame:
    """``source, row_id, extra, missing`` for the last open row of each source.

    It ends full or empty by chance, unless the other rows can make up for only
    one of the two. ``missing`` are the words that they have to add, or to give
    up if negative.
    """
    sums = whole.groupBy("source").agg(
        F.sum(F.when(F.col("extra"), F.col("size")).otherwise(0.0)).alias("taken"), F.sum("size").alias("words")
    )
    last = last.join(sums, "source", "left").na.fill(0.0, ["taken", "words"])
    # Less than half a word is a rounding error.
    if_full = F.greatest(F.col("size") - F.col("held") - F.col("taken"), F.lit(0.5))
    if_empty = F.greatest(F.col("held") - (F.col("words") - F.col("taken")), F.lit(0.5))
    by_chance = _chance(F.col("hash")) * F.col("size") < F.col("held")
    extra = F.when(if_full == if_empty, by_chance).otherwise(if_full < if_empty)
    last = last.withColumn("extra", extra)
    missing = F.col("held") - F.when(F.col("extra"), F.col("size")).otherwise(0.0)
    return last.select("source", "row_id", "extra", missing.alias("missing"))


def _made_up(whole: DataFrame, last: DataFrame) -> DataFrame:
    """``whole`` with as many rows turned from left out to taken, or back, as make up for the ``missing`` words."""
    wanted = last.select("source", "missing")
    turnable = whole.join(wanted, "source").where(F.col("extra") == (F.col("missing") < 0))
    order = [F.col("source"), F.col("place")]
    ranged = in_ranges(turnable.select("source", "place", "size", "missing"), *order)
    running = with_running_total(ranged, order, "size", "upto")
    # Tables of one row per source are written, so that joins with them know their size.
    before = saved(running.groupBy("source").agg(F.min(F.col("upto") - F.col("size")).alias("before")), "before")
    near = F.col("upto") - F.col("before") - F.col("size") / 2 < F.abs("missing")
    turned = saved(running.join(before, "source").where(near).select("source", "place", "size"), "turned")
    # What is still missing is less than a row; the row nearest to it in size comes last.
    moved = turned.groupBy("source").agg(F.sum("size").alias("moved"))
    after = wanted.join(moved, "source", "left").na.fill(0.0, ["moved"])
    after = after.select("source", (F.col("missing") - F.signum("missing") * F.col("moved")).alias("missing"))
    after = saved(after, "after")
    places = turned.select("source", "place", F.lit(True).alias("turned"))
    whole = whole.join(places, ["source", "place"], "left")
    whole = whole.withColumn("extra", F.col("extra") != F.coalesce("turned", F.lit(False))).drop("turned")
    whole = saved(whole, "whole")
    miss = F.abs(F.col("size") - F.abs("missing"))
    fitting = whole.join(after, "source").where((F.col("extra") == (F.col("missing") < 0)) & (miss < F.abs("missing")))
    closing = fitting.groupBy("source").agg(F.min(F.struct(miss, "place")).getField("place").alias("closing"))
    whole = whole.join(saved(closing, "closing"), "source", "left")
    return whole.withColumn("extra", F.col("extra") != F.coalesce(F.col("place") == F.col("closing"), F.lit(False)))


def rounded(shares: DataFrame) -> DataFrame:
    """``row_id, extra`` for ``row_id, key, source, size, p``: whether each row gets a copy.

    Needs 0 < p < 1 and positive sizes. Per source, the sizes of the rows chosen
    add up to the sum of p * size but for about the smallest row's size, or as
    near as a row allows that is longer than all others together.
    """
    rows = shares.select(
        F.struct("source").alias("source"),  # equal to itself even if the source is null
        F.xxhash64("key").alias("hash"),
        F.col("size").cast("double").alias("size"),
        (F.col("p") * F.col("size")).alias("held"),
        "row_id",
    )
    rows = saved(with_position(rows, F.col("source"), F.col("hash"), F.col("size"), F.col("row_id")), "open")
    # Written, so that its size is known and the join need not bring all rows of a source together.
    first = saved(rows.groupBy("source").agg(F.min("position").alias("first")), "first")
    rows = rows.join(first, "source").withColumn("place", F.col("position") - F.col("first")).drop("position", "first")
    whole, last = _paired(rows)
    last = saved(_nearest_choice(last, whole), "last")
    return _made_up(whole, last).select("row_id", "extra").unionByName(last.select("row_id", "extra"))


def mixed(docs: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Each row of ``doc, source, size`` with its source's size and target and its number of copies.

    ``doc`` may be any column, such as a struct of all columns of a table; rows
    are told apart even if they are equal. Adds ``source_size, target, copies``.
    A null source is a source of its own. A row of size 0 does not count towards
    any target and is kept once. The draw depends on ``key`` alone, so that runs
    over the same rows agree; rows of equal key and size may swap.
    """
    rows = saved(docs.withColumn("row_id", F.monotonically_increasing_id()), "mix")
    aimed = saved(targets(rows.select("source", "size"), weights, most), "targets")
    known = rows.select("row_id", "key", F.col("source").alias("_source"), "size")
    shares = known.join(aimed, F.col("_source").eqNullSafe(F.col("source"))).where("size > 0")
    share = F.least(F.try_divide("target", "source_size"), F.lit(float(most)))
    shares = shares.withColumn("p", share - F.floor(share)).where("p > 0")
    extra = rounded(shares.select("row_id", "key", "source", "size", "p")).where("extra")
    extra = extra.select("row_id", F.lit(1).alias("extra"))
    aimed = aimed.withColumnRenamed("source", "_source")
    placed = rows.join(aimed, F.col("source").eqNullSafe(F.col("_source"))).join(extra, "row_id", "left")
    copies = F.when(F.col("size") > 0, F.floor(share) + F.coalesce("extra", F.lit(0))).otherwise(1)
    return placed.withColumn("copies", copies.cast("int")).drop("row_id", "extra", "_source")


def mixture_report(spark, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = docs.select("doc_id", F.col("doc_id").alias("key"), "source", word_count("text").alias("size"))
    return mixed(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def mix_documents(docs: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``docs`` with each row repeated or left out so that its sources meet their targets in words."""
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    sized = docs.select(whole.alias("doc"), F.col("doc_id").alias("key"), "source", word_count("text").alias("size"))
    repeated = mixed(sized, weights, most).where("copies > 0")
    return repeated.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
