"""Hard negatives: vectors of another label that score close below an anchor's positives.

The anchors of a block form a spanning tree in which each hangs from a near one.
A vector's score with an anchor differs from its score with the anchor's parent
by at most the length of the edge times the vector's norm. So the scores at a
parent bound those at its children, and only vectors whose bounds reach into the
wanted window of scores are multiplied again. Bounds that nothing narrowed are
passed on, wider by each further edge.

Anchors meet vectors in blocks, first those of their own label to find the
positives, then all others to fill the window below each positive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import saved, with_position
from tillroll.llm.vectors import is_finite, matrix

POSITIVES = 5
NEGATIVES = 3
# Negatives score between these percentages of the positive's score.
WINDOW = (50, 95)

# Anchors and vectors that meet in one task, at most and on average.
ANCHOR_BLOCK = 2048
VECTOR_BLOCK = 16_384

Places = np.ndarray
Wanted = Callable[[int, np.ndarray, np.ndarray], Places]


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's parent and its distance from it; the first point is the root.

    With every doubling of the tree the new points hang from their nearest among
    the earlier ones, so a path is no longer than the logarithm of their number.
    """
    parent = np.zeros(len(points), np.int64)
    square = (points**2).sum(1)
    size = 1
    while size < len(points):
        new = slice(size, min(2 * size, len(points)))
        parent[new] = (square[:size] - 2 * points[new] @ points[:size].T).argmin(1)
        size *= 2
    return parent, np.sqrt(((points - points[parent]) ** 2).sum(1))


def scores_in_reach(anchors: np.ndarray, rows: np.ndarray, wanted: Wanted) -> Iterator[tuple[int, Places, np.ndarray]]:
    """For each anchor the rows that ``wanted`` picks by their bounds, with exact scores.

    ``wanted(anchor, low, high)`` gets bounds on all rows' scores and returns the
    places of those to score.
    """
    parent, edge = spanning_tree(anchors.astype(np.float64))
    children = [[] for _ in anchors]
    for child in range(1, len(anchors)):
        children[parent[child]].append(child)
    norms = np.sqrt((rows.astype(np.float64) ** 2).sum(1))
    # A row's score lies within far * norm of the known one, where far is the way from the last exact score.
    open_anchors = [(0, rows @ anchors[0], np.zeros(len(rows)))]
    while open_anchors:
        anchor, known, far = open_anchors.pop()
        if anchor:
            far = far + edge[anchor]
        # Scores are whole numbers; half a unit covers what rounding may take from the bound.
        slack = far * norms * (1 + 1e-9) + 0.5
        places = wanted(anchor, known - slack, known + slack)
        # Copying most rows would take longer than multiplying all in place.
        few = 8 * len(places) < len(rows)
        exact = rows[places] @ anchors[anchor] if few else (rows @ anchors[anchor])[places]
        yield anchor, places, exact
        if children[anchor]:
            known = known.copy()
            known[places], far[places] = exact, 0
            open_anchors.extend((child, known, far) for child in children[anchor])


def highest(scores: np.ndarray, top: int) -> Places:
    """Places of the ``top`` highest scores in falling order, ties to earlier places."""
    places = np.arange(len(scores))
    if len(scores) > top:
        limit = np.partition(scores, -top)[-top]
        above = np.flatnonzero(scores > limit)
        places = np.concatenate([above, np.flatnonzero(scores == limit)[: top - len(above)]])
    return places[np.lexsort((places, -scores[places]))]


def _reaching(low: np.ndarray, high: np.ndarray, top: int) -> np.ndarray:
    """Which rows may be among the ``top`` highest."""
    if len(low) <= top:
        return np.ones(len(low), bool)
    return high >= np.partition(low, -top)[-top]


def _matrices(anchors: pa.Table, vectors: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Both sides' vectors, as doubles where these keep all scores exact, else as longs."""
    sides = matrix(anchors["vector"], width), matrix(vectors["vector"], width)
    if np.abs(sides[0]).max(initial=0) * np.abs(sides[1]).max(initial=0) * width < 1 << 53:
        return sides
    return matrix(anchors["vector"], width, np.int64), matrix(vectors["vector"], width, np.int64)


def _table(columns: dict[str, list[np.ndarray]]) -> pa.Table:
    return pa.table({k: np.concatenate(v).astype(np.int64) if v else np.empty(0, np.int64) for k, v in columns.items()})


def _met(anchors: DataFrame, vectors: DataFrame, solve: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``solve`` for all anchors and vectors of the same ``cell``, in blocks of both."""
    parts = anchors.groupBy("cell").agg(F.min("part").alias("first"), F.max("part").alias("last"))
    sizes = vectors.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / VECTOR_BLOCK).alias("blocks"))
    spread = saved(sizes.join(parts, "cell"), "blocks")
    here = vectors.join(spread, "cell").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    here = here.withColumn("part", F.explode(F.sequence("first", "last"))).drop("first", "last", "blocks")
    sent = anchors.join(spread.select("cell", "blocks"), "cell")
    sent = sent.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")
    keys = ["cell", "block", "part"]
    return sent.groupBy(*keys).cogroup(here.groupBy(*keys)).applyInArrow(solve, schema)


def _first(rows: DataFrame, keys: list[str], score: str, vec_id: str, top: int) -> DataFrame:
    """Per key the ``top`` rows of highest score, ties to smaller ids, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), vec_id)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _positives(anchors: DataFrame, vectors: DataFrame, width: int, top: int) -> DataFrame:
    """``anchor_id, positive_id, positive_score`` of each anchor's best vectors of its own label."""

    def solve(asked: pa.Table, found: pa.Table) -> pa.Table:
        out = {"anchor_id": [], "positive_id": [], "positive_score": []}
        if asked.num_rows and found.num_rows:
            found = found.sort_by("vec_id")
            ids, names = found["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
            points, rows = _matrices(asked, found, width)

            def wanted(anchor: int, low: np.ndarray, high: np.ndarray) -> Places:
                others = np.flatnonzero(ids != names[anchor])
                return others[_reaching(low[others], high[others], top)]

            for anchor, places, scores in scores_in_reach(points, rows, wanted):
                best = highest(scores, top)
                out["anchor_id"].append(np.full(len(best), names[anchor]))
                out["positive_id"].append(ids[places[best]])
                out["positive_score"].append(scores[best])
        return _table(out)

    cells = [side.withColumn("cell", F.col("label").cast("long")) for side in (anchors, vectors)]
    found = _met(*cells, solve, "anchor_id long, positive_id long, positive_score long")
    return _first(found, ["anchor_id"], "positive_score", "positive_id", top).drop("rank")


def _negatives(anchors: DataFrame, vectors: DataFrame, width: int, top: int, window: tuple[int, int]) -> DataFrame:
    """``anchor_id, positive_score, rank, negative_id, negative_score`` for each of the anchor's ``positive_scores``."""

    def solve(asked: pa.Table, found: pa.Table) -> pa.Table:
        out = {"anchor_id": [], "positive_score": [], "negative_id": [], "negative_score": []}
        if asked.num_rows and found.num_rows:
            found = found.sort_by("vec_id")
            ids, labels = found["vec_id"].to_numpy(), found["label"].to_numpy()
            names, own = asked["vec_id"].to_numpy(), asked["label"].to_numpy()
            positives = asked["positive_scores"].to_pylist()
            points, rows = _matrices(asked, found, width)
            # The least and greatest whole score in the window of each positive.
            windows = [[(p, -(-window[0] * p // 100), window[1] * p // 100) for p in scores] for scores in positives]

            def wanted(anchor: int, low: np.ndarray, high: np.ndarray) -> Places:
                others = np.flatnonzero(labels != own[anchor])
                low, high = low[others], high[others]
                picked = np.zeros(len(others), bool)
                for _, least, most in windows[anchor]:
                    sure = low[(low >= least) & (high <= most)]
                    least = np.partition(sure, -top)[-top] if len(sure) >= top else least
                    picked |= (high >= least) & (low <= most)
                return others[picked]

            for anchor, places, scores in scores_in_reach(points, rows, wanted):
                for positive, least, most in windows[anchor]:
                    inside = np.flatnonzero((scores >= least) & (scores <= most))
                    best = inside[highest(scores[inside], top)]
                    out["anchor_id"].append(np.full(len(best), names[anchor]))
                    out["positive_score"].append(np.full(len(best), positive))
                    out["negative_id"].append(ids[places[best]])
                    out["negative_score"].append(scores[best])
        return _table(out)

    cells = [side.withColumn("cell", F.lit(0).cast("long")) for side in (anchors, vectors)]
    found = _met(*cells, solve, "anchor_id long, positive_score long, negative_id long, negative_score long")
    return _first(found, ["anchor_id", "positive_score"], "negative_score", "negative_id", top)


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` holds ``vec_id, label, vector`` with arrays of whole numbers;
    ``anchors`` holds the ``vec_id`` of those to search for. An anchor's positives
    are the other vectors of its label that score highest with it by inner
    product. For each, the best vectors of other labels follow whose score lies
    within ``window`` per cent of the positive's. Ties go to smaller ids.

    Rows with a null in any of the three columns take no part. Of several rows
    with one vec_id the least by label and vector counts. Shorter vectors compare
    as if followed by zeros. Other columns are ignored. Anchors without positives
    and positives without negatives give no row.
    """
    known = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    known = known.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    known = saved(known.select("vec_id", "row.label", "row.vector"), "vectors")
    width = known.agg(F.max(F.size("vector"))).first()[0] or 0
    # Neighbours in this order have one label and agree in the signs of their first components.
    signs = F.concat_ws("", F.transform(F.slice("vector", 1, 64), lambda x: F.when(x < 0, "0").otherwise("1")))
    asked = known.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi").withColumn("signs", signs)
    asked = with_position(asked, "label", "signs", "vec_id").withColumn("part", F.floor(F.col("position") / ANCHOR_BLOCK))
    asked = saved(asked.select("vec_id", "label", "vector", "part"), "anchors")

    near = saved(_positives(asked, known, width, positives), "positives")
    scores = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("positive_scores"))
    below = _negatives(asked.join(scores, "vec_id"), known, width, negatives, window)
    return near.join(below, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def hard_negative_report(spark, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding, among all.

    Components count as floor(256 x). Every seventh embedding is moved to the next
    of ten labels, so that some neighbours of each anchor carry a wrong label.
    """
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(is_finite("embedding"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = rows.select("vec_id", label.alias("label"), vector.alias("vector"))
    return hard_negatives(vectors, vectors.where("vec_id % 50 = 0"))
