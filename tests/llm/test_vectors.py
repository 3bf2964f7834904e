"""Hard negatives and whitening against plain versions, on small made-up vectors with odd cases."""

import math

import numpy as np
import pytest

from tillroll.llm import hard_negatives
from tillroll.llm.eigen import leading_eigenpairs
from tillroll.llm.hard_negatives import hard_negatives as mined
from tillroll.llm.hard_negatives import hard_negative_report, scores_in_reach
from tillroll.llm.whitening import whitened, whitening_report

SCHEMA = "vec_id long, label int, vector array<long>, part string, rank string"


@pytest.fixture(scope="module")
def rows():
    """Three clusters, a vector that a third of all rows share, nulls, a short vector and a repeated row."""
    rng = np.random.default_rng(5)
    centres = rng.integers(-200, 200, (3, 6))
    found = [(i, i % 4, (centres[i % 3] + rng.integers(-90, 90, 6)).tolist()) for i in range(240)]
    found += [(1000 + i, i % 4, [120] * 6) for i in range(120)]
    found += [(2000, None, [1] * 6), (2001, 1, None), (2002, 1, [150, 90]), (None, 1, [9] * 6)]
    return [*found, found[7]]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)


def plain_negatives(rows, asked, window):
    whole = {i: (label, np.array((v + [0] * 6)[:6])) for i, label, v in rows if None not in (i, label, v)}
    out = []
    for a in asked:
        label, anchor = whole[a]
        scores = {i: int(v @ anchor) for i, (_, v) in whole.items()}
        own = [i for i in whole if i != a and whole[i][0] == label]
        others = [i for i in whole if whole[i][0] != label]
        for p in sorted(own, key=lambda i: (-scores[i], i))[:5]:
            inside = [i for i in others if window[0] * scores[p] <= 100 * scores[i] <= window[1] * scores[p]]
            best = sorted(inside, key=lambda i: (-scores[i], i))[:3]
            out += [(a, p, k + 1, i, scores[p], scores[i]) for k, i in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("window", [(50, 95), (90, 100)])
def test_hard_negatives_equal_all_scores(vectors, rows, window, monkeypatch):
    # Small blocks, so that anchors and vectors meet in several.
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 16)
    monkeypatch.setattr(hard_negatives, "VECTOR_BLOCK", 50)
    anchors = vectors.where("vec_id % 5 = 0")
    asked = [i for i, label, v in rows if None not in (i, label, v) and i % 5 == 0]
    assert sorted(map(tuple, mined(vectors, anchors, window=window).collect())) == plain_negatives(rows, asked, window)


def test_hard_negatives_of_nothing(vectors):
    assert mined(vectors.where("false"), vectors).count() == 0
    assert mined(vectors, vectors.where("false")).count() == 0


def test_only_rows_in_reach_are_scored_again():
    rng = np.random.default_rng(2)
    anchors = np.vstack([rng.integers(-3, 3, (20, 8)) + centre for centre in (-400, 500)]).astype(float)
    rows = rng.integers(-500, 500, (1000, 8)).astype(float)
    scored = 0

    def wanted(anchor, low, high):
        exact = rows @ anchors[anchor]
        assert np.all((low <= exact) & (exact <= high))
        return np.flatnonzero(high >= np.partition(low, -5)[-5])

    for anchor, places, scores in scores_in_reach(anchors, rows, wanted):
        assert np.array_equal(scores, rows[places] @ anchors[anchor])
        assert set(np.argsort(rows @ anchors[anchor])[-5:]) <= set(places)
        scored += len(places)
    assert scored < len(anchors) * len(rows) / 2


def test_hard_negative_report_moves_labels(spark, tmp_path):
    rows = [(i, [math.cos(i), math.sin(i), 0.5], i % 3) for i in range(120)]
    rows += [(200, None, 1), (201, [None, 1.0, 1.0], 1), (202, [float("inf")] * 3, 1), (203, [0.1] * 3, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = [
        (i, (label + 1) % 10 if i % 7 == 0 else label, [math.floor(256 * float(np.float32(x))) for x in v])
        for i, v, label in rows[:120]
    ]
    assert sorted(map(tuple, hard_negative_report(spark, str(tmp_path)).collect())) == plain_negatives(whole, [0, 50, 100], (50, 95))


@pytest.mark.parametrize(
    "matrix",
    [
        np.cov(np.random.default_rng(1).normal(size=(30, 99))),
        np.diag([3.0, 3, 3, 1, 0]),
        np.ones((6, 6)),
        np.zeros((4, 4)),
        [[2.0, 1], [1, 2]],
        [[7.0]],
    ],
)
def test_leading_eigenpairs(matrix):
    values, vectors = leading_eigenpairs(np.array(matrix), 8)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:8], atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)


def test_whitened_equals_plain_components(vectors, rows):
    known = [(i, (v + [0] * 6)[:6]) for i, _, v in rows if v is not None]
    x = np.array([v for _, v in known])
    off = len(x) * x - x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ axes[:, ::-1] / np.sqrt(values[::-1])
    got = whitened(vectors, 4).collect()
    assert len(got) == 4 * len(known)
    kinds = {}
    for r in got:
        kinds.setdefault((r.vec_id, r.component), []).append(r)
    for (vec_id, _), z, d in zip(known, want, (off**2).sum(1)):
        for k in range(4):
            r = kinds[vec_id, k + 1][0]
            assert (r.n, r.deviation) == (len(x), d)
            assert abs(r.whitened) == pytest.approx(abs(z[k]), abs=1e-9)
            assert r.explained == pytest.approx(values[-1 - k] / values.sum()) and r.identity_error < 1e-9


def test_whitening_of_few_directions(spark, vectors):
    line = spark.createDataFrame([(i, [i, 2 * i, 0]) for i in range(9)], "vec_id long, vector array<long>")
    assert {r.component for r in whitened(line).collect()} == {1}
    assert whitened(line.where("vec_id = 3")).count() == 0
    assert whitened(vectors.where("false")).count() == 0
    assert whitened(line.selectExpr("vec_id", "array() :: array<long> AS vector")).count() == 0


def test_whitening_report_skips_broken_vectors(spark, tmp_path):
    rows = [(i, [i / 7, math.sin(i)]) for i in range(30)] + [(40, None), (41, [None, 1.0]), (42, [float("nan")] * 2)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert {r.vec_id for r in whitening_report(spark, str(tmp_path)).collect()} == set(range(30))
