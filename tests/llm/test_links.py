"""Vector search, graph components and tool calls on small made-up rows."""

import json

import numpy as np

from tillroll.llm.graph import components
from tillroll.llm.nearest import nearest, whole_vectors
from tillroll.llm.tool_calls import linked_tool_calls


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


def test_nearest_equals_all_scores(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(300)] + [(300 + i, [0.5] * 6) for i in range(50)]
    rows += [(400, None), (401, [None] * 6), (402, [float("nan")] * 6)]
    vectors = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    known = {r.vec_id: np.array(r.vector) for r in vectors.collect()}
    assert len(known) == 350
    want = []
    for q in (0, 50, 300):
        scores = sorted((-int(known[q] @ v), i) for i, v in known.items() if i != q)[:5]
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    got = nearest(vectors, vectors.where("vec_id IN (0, 50, 300)")).collect()
    assert sorted(map(tuple, got)) == want
    assert nearest(vectors.where("false"), vectors.where("false")).count() == 0


def test_tool_calls_are_ordered_checked_and_canonical(spark):
    # Made-up calls: a chain, a circle, bad arguments, an id used in two chats and twice in one.
    calls = [
        (1, 1, "a", "find", '{"q": "x", "n": 2}', None),
        (1, 3, "b", "find", '{"n": "2", "z": 1}', ["a"]),
        (1, 5, "c", "find", "{", ["a", "b"]),
        (1, 7, "d", "nothing", "{}", ["e"]),
        (1, 9, "e", "find", '{"q": ""}', ["d"]),
        (2, 1, "a", "find", None, None),
        (2, 2, None, None, None, None),
        (2, 3, "b", "find", '{"q": "y"}', ["a"]),
        (2, 5, "b", "find", '{"q": "z"}', ["b"]),
    ]
    calls = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>")
    results = [(1, "a", "found"), (1, "b", ""), (1, "lost", "?"), (2, "b", "second"), (2, "b", "third")]
    results = spark.createDataFrame(results, "conv_id long, call_id string, content string")
    tools = {"find": {"q": ("string", True), "n": ("integer", False)}}
    rows = linked_tool_calls(calls, results, tools).collect()
    got = {r.call_id: r for r in rows if r.conv_id == 1}
    assert {k: r.step for k, r in got.items()} == {"a": 0, "b": 1, "c": 2, "d": None, "e": None}
    assert got["a"].problems == []
    assert got["a"].message == '{"arguments":{"n":2,"q":"x"},"id":"a","name":"find","result":"found","step":0}'
    assert got["b"].problems == ["argument n is no integer", "missing argument q", "unknown argument z"]
    assert got["c"].problems == ["arguments are no JSON object", "no result"]
    assert got["d"].problems == ["unknown tool", "needs cannot be met", "no result"]
    assert json.loads(got["e"].message)["arguments"] == {"q": ""}
    other = {r.turn: r for r in rows if r.conv_id == 2}
    assert {k: (r.call_id, r.step) for k, r in other.items()} == {1: ("a", 0), 3: ("b", 1), 5: ("b", 2)}
    assert other[1].problems == ["arguments are no JSON object", "no result"]
    assert other[3].problems == ["several results"] and json.loads(other[3].message)["result"] == "second"
    assert other[5].problems == ["repeated call id", "no result"]
    assert json.loads(other[5].message)["arguments"] == {"q": "z"}
