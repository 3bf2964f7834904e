"""Exact top-k search by inner product as a Voronoi join.

Vectors are grouped around pivots, each with its nearest. A group's summary is
its pivot, its size and its radius, the largest distance from the pivot. As no
member can score more than the pivot's score plus the query's length times the
radius, a query is sent only to groups that may beat what it has found in the
group that promises most. Groups are solved locally with matrix products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import saved

TOP = 5
# Vectors of one group, and queries, that meet in one task at most.
BLOCK = 8192

FOUND = "query_id long, vec_id long, score long"


def _matrix(lists: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Rows of equal length; shorter vectors are followed by zeros."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    values = lists.flatten().to_numpy().astype(np.float64)
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _grouped(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vec_id, vector, cell, distance`` with the nearest pivot of each vector."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = shared.value
        for batch in batches:
            rows = _matrix(batch.column(1), points.shape[1])
            square = (rows**2).sum(1)[:, None] + (points**2).sum(1) - 2 * rows @ points.T
            cell = square.argmin(1)
            distance = np.sqrt(((rows - points[cell]) ** 2).sum(1))
            columns = [*batch.columns, pa.array(cell), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "vector", "cell", "distance"])

    schema = "vec_id long, vector array<long>, cell long, distance double"
    return vectors.select("vec_id", "vector").mapInArrow(run, schema)


def _routes(queries: DataFrame, cells: dict, pivots: np.ndarray) -> DataFrame:
    """The cells each query must visit: ``query_id, vector, cell``.

    Without a column ``least`` the cell that promises most; with it, all others
    that may hold a score of at least that much.
    """
    shared = queries.sparkSession.sparkContext.broadcast((pivots, np.array(list(cells)), np.array(list(cells.values()))))
    further = "least" in queries.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points, numbers, radius = shared.value
        for batch in batches:
            rows = _matrix(batch.column(1), points.shape[1])
            # One more unit covers what rounding may take from the bound.
            most = rows @ points[numbers].T + np.sqrt((rows**2).sum(1))[:, None] * radius + 1
            goes = np.zeros(most.shape, bool)
            goes[np.arange(len(rows)), most.argmax(1)] = True
            if further:
                goes = ~goes & (most >= batch.column(2).to_numpy(zero_copy_only=False)[:, None])
            row, cell = np.nonzero(goes)
            sent = batch.select([0, 1]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(numbers[cell])], names=["query_id", "vector", "cell"])

    return queries.mapInArrow(run, "query_id long, vector array<long>, cell long")


def _best(scores: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Places of the highest scores, ties to smaller ids."""
    if len(scores) > top:
        limit = np.partition(scores, len(scores) - top)[len(scores) - top]
        places = np.flatnonzero(scores >= limit)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:top]


def _solved(routes: DataFrame, data: DataFrame, blocks: DataFrame, width: int, top: int) -> DataFrame:
    """Each query's best vectors in every block of the cells it visits."""

    def solve(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and vectors.num_rows:
            ids, asked = vectors["vec_id"].to_numpy(), queries["query_id"].to_numpy()
            rows, wanted = _matrix(vectors["vector"], width), _matrix(queries["vector"], width)
            # Products of whole numbers are exact in doubles up to 2^53, else in longs.
            if np.abs(rows).max() * np.abs(wanted).max() * width >= 1 << 53:
                rows, wanted = rows.astype(np.int64), wanted.astype(np.int64)
            for at in range(0, len(asked), 256):
                for query, scores in zip(asked[at : at + 256], wanted[at : at + 256] @ rows.T):
                    others = np.flatnonzero(ids != query)
                    best = others[_best(scores[others], ids[others], top)]
                    out["query_id"].append(np.full(len(best), query))
                    out["vec_id"].append(ids[best])
                    out["score"].append(scores[best].astype(np.int64))
        return pa.table({k: np.concatenate(v) if v else np.empty(0, np.int64) for k, v in out.items()})

    # Large cells meet their queries in several blocks, and many queries come in blocks, too.
    here = data.join(F.broadcast(blocks), "cell")
    here = here.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
    here = here.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    sent = routes.join(F.broadcast(blocks), "cell").withColumn("part", F.pmod(F.xxhash64("query_id"), F.col("parts")))
    sent = sent.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    keys = ["cell", "block", "part"]
    both = sent.select(*keys, "query_id", "vector").groupBy(*keys).cogroup(here.select(*keys, "vec_id", "vector").groupBy(*keys))
    return both.applyInArrow(solve, FOUND)


def _blocks(data: DataFrame, routes: DataFrame) -> DataFrame:
    sizes = data.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    asked = routes.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    return saved(sizes.join(asked, "cell"), "blocks")


def nearest(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``top`` vectors of highest inner product.

    Both tables hold ``vec_id, vector`` with arrays of whole numbers without
    nulls. A row never finds its own vec_id. Ties go to the smaller vec_id.
    Vectors of different lengths compare as if followed by zeros.
    """
    vectors = saved(vectors.select("vec_id", "vector"), "vectors")
    stats = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width")).first()
    width = stats.width or 0
    # As many pivots as vectors in a group: both grow with the square root of the data.
    chosen = vectors.orderBy(F.xxhash64("vec_id")).limit(math.isqrt(stats.n) + 1).select("vector").collect()
    pivots = np.zeros((max(len(chosen), 1), width))
    for row, pivot in zip(chosen, pivots):
        pivot[: len(row.vector)] = row.vector
    data = saved(_grouped(vectors, pivots), "cells")
    cells = {row.cell: row.radius for row in data.groupBy("cell").agg(F.max("distance").alias("radius")).collect()}
    asked = queries.select(F.col("vec_id").alias("query_id"), "vector")
    if not cells:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    first = saved(_routes(asked, cells, pivots), "routes")
    found = saved(_solved(first, data, _blocks(data, first), width, top), "found")
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id")))
    least = found.groupBy("query_id").agg(F.slice(ranked, 1, top).alias("best"))
    least = least.where(F.size("best") == top).select("query_id", (-F.element_at("best", -1).minus).cast("double").alias("least"))
    open_queries = asked.join(least, "query_id", "left").select(
        "query_id", "vector", F.coalesce("least", F.lit(float("-inf"))).alias("least")
    )
    further = saved(_routes(open_queries, cells, pivots), "routes")
    every = found.unionByName(_solved(further, data, _blocks(data, further), width, top))
    best = every.groupBy("query_id").agg(F.slice(ranked, 1, top).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), "hit.vec_id", (-F.col("hit.minus")).alias("score")
    )


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, vector`` with each component as floor(256 x); rows with missing or non-finite ones are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = embeddings.where(F.col("embedding").isNotNull() & finite)
    return known.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))


def nearest_report(spark, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all."""
    vectors = whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
