"""Document operators against plain versions, on small made-up rows with odd cases."""

import hashlib
import math
import os
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import sentencepiece

from tillroll.llm import fingerprints, language_model, mixing, near_duplicates, pieces, quality, shards, token_counts

# Made-up texts: null, empty, blank, one word, repeated, shared passages, one very long.
PASSAGE = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    None,
    "",
    " \n\t",
    "One",
    "one",
    PASSAGE,
    PASSAGE.upper(),
    PASSAGE + " more",
    PASSAGE.replace("word30", "other"),
    "a  b c\td\x0be f g",
    "zwei Wörter 日本語 🙂 ▁ <s>",
    "la " * 30_000 + "fin",
    *(f"text {i} " + " ".join(f"w{i * j % 97}" for j in range(i)) for i in range(40)),
]
SCHEMA = "doc_id long, text string, source string, copies string, size string"


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    rows = [(i, text, [None, "a", "b", "c"][i % 4], "x", "y") for i, text in enumerate(TEXTS)]
    path = str(tmp_path_factory.mktemp("docs") / "docs.parquet")
    spark.createDataFrame(rows, SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def test_near_duplicates_match_all_pairs(docs, empty):
    sets = {}
    for i, text in enumerate(TEXTS):
        w = words(text)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    first = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((first[a], first[b]))
            first = {i: low if c == high else c for i, c in first.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), first[i], first[i] == i) for i in sets}
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert near_duplicates.without_near_duplicates(docs).columns == docs.columns


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())


def test_pieces_equal_the_library(docs, library):
    index = pieces.read_model(pieces.default_model())
    odd = [*TEXTS, *("-" * k + " " * k + "z" for k in range(40))]
    wanted = library.encode([text or "" for text in odd])
    ids = index.encode(pa.array(odd, pa.string()))
    assert ids.to_pylist() == wanted
    assert index.decode(ids).to_pylist() == [library.decode(x) for x in wanted]
    got = {r.doc_id: r.piece_ids for r in pieces.encoded(docs, index).collect()}
    assert got == dict(enumerate(wanted[: len(TEXTS)]))


def test_token_counts_equal_the_library(docs, library):
    rows = token_counts.with_token_counts(docs, pieces.default_model()).collect()
    wanted = {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(TEXTS)}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == wanted


def test_language_model_adds_up_plain_probabilities(docs, monkeypatch):
    # Several slices of the keys and several blocks of texts.
    monkeypatch.setattr(language_model, "SLICE_KEYS", 5000)
    learned = {i for i in range(len(TEXTS)) if i % 3}
    rows = language_model.scored(docs.selectExpr("doc_id", "text", "doc_id % 3 != 0 AS training", "source")).collect()
    tokens = {i: [*words(text), 0] for i, text in enumerate(TEXTS)}
    count = Counter(w for i in learned for w in tokens[i])
    runs = Counter(run for i in learned for k in (1, 2) for run in zip(*([*[1] * j, *tokens[i]] for j in range(k, -1, -1))))
    n, m = sum(count.values()), language_model.PRIOR
    for state in ((1,), (1, 1)):
        runs[state] = len(learned)
    runs.update({(w,): c for w, c in count.items()})

    def base(w):
        return (count[w] + 0.5) / (n + 0.5 * (len(count) + 1))

    def chance(state, w):
        lower = chance(state[1:], w) if state[1:] else base(w)
        return (runs[(*state, w)] + m * lower) / (runs[state] + m)

    assert len(rows) == len(TEXTS)
    for r in rows:
        w = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(count[x] > 0 for x in w), n)
        assert r.base_score == pytest.approx(sum(math.log10(base(x)) for x in w))
        steps = (chance((u, v), x) for u, v, x in zip([1, 1, *w], [1, *w], w))
        assert r.score == pytest.approx(sum(map(math.log10, steps)))


def test_language_model_of_nothing_and_of_untrained_texts(docs, empty):
    assert language_model.scored(empty.selectExpr("doc_id", "text", "true AS training")).count() == 0
    rows = language_model.scored(docs.selectExpr("doc_id", "text", "CAST(null AS boolean) AS training")).collect()
    assert len(rows) == len(TEXTS) and {(r.training, r.n_known, r.train_tokens) for r in rows} == {(False, 0, 0)}
    assert all(r.score == pytest.approx(r.n_tokens * math.log10(0.5 / 0.5)) for r in rows)


def test_mixture_meets_targets(docs, empty):
    sized = docs.selectExpr("doc_id", "doc_id AS key", "source", "50 + doc_id AS size")
    rows = mixing.mixed(sized).collect()
    assert len(rows) == len(TEXTS) and all(0 <= r.copies <= 3 for r in rows)
    for source in (None, "a", "b", "c"):
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= max(r["size"] for r in own)
    assert {r.doc_id: r.copies for r in rows} == {r.doc_id: r.copies for r in mixing.mixed(sized).collect()}
    assert mixing.mix_documents(docs).columns == docs.columns
    assert mixing.mix_documents(empty).count() == 0


def test_targets_follow_weights_up_to_the_limit(spark):
    # The small sources stop at three times their size, and the others share what is left.
    sizes = {None: 900, "a": 10, "b": 2_000, "c": 30, "d": 5_000}
    weights = dict(zip(["a", "b", "c", "d", None], (1, 2, 3, 1, 2)))
    wanted, left = {}, sum(sizes.values())
    while len(wanted) < len(sizes):
        still = {s: left * w / sum(w for s, w in weights.items() if s not in wanted) for s, w in weights.items() if s not in wanted}
        full = {s: 3 * sizes[s] for s, share in still.items() if share > 3 * sizes[s]}
        wanted.update(full or still)
        left -= sum(full.values())
    rows = [(s, n // 10) for s, n in sizes.items() for _ in range(10)]
    got = mixing.targets(spark.createDataFrame(rows, "source string, size long")).collect()
    assert {r.source: r.source_size for r in got} == sizes
    assert {r.source: r.target for r in got} == pytest.approx(wanted)


def test_every_row_is_taken_as_often_as_its_share_says(spark):
    # Each source is a draw of its own over rows of the same twelve sizes.
    rows = [(f"{s}-{i}", f"s{s}", 10 * (i + 1), 0.3) for s in range(800) for i in range(12)]
    shares = spark.createDataFrame(rows, "key string, source string, size long, p double").selectExpr("key AS row_id", "*")
    chosen = mixing.rounded(shares).where("extra").join(shares, "row_id").groupBy("size").count().collect()
    assert len(chosen) == 12 and all(abs(r["count"] / 800 - 0.3) < 0.08 for r in chosen)


def test_short_documents_make_up_for_a_long_one(spark):
    # Half of each source is wanted: 20,000 words, with or without the long document.
    rows = [(f"{s}-{i}", f"s{s}", 100 if i else 20_000, 0.5) for s in range(12) for i in range(201)]
    shares = spark.createDataFrame(rows, "key string, source string, size long, p double").selectExpr("key AS row_id", "*")
    chosen = mixing.rounded(shares).where("extra").join(shares, "row_id").collect()
    assert {s: sum(r["size"] for r in chosen if r.source == f"s{s}") for s in range(12)} == dict.fromkeys(range(12), 20_000)
    assert 0 < sum(r["size"] == 20_000 for r in chosen) < 12


def test_shards_are_even_and_keep_groups(docs):
    sized = docs.selectExpr("doc_id", "length(coalesce(text, '')) + 1L AS size", "md5(text) AS `group`")
    rows = shards.sharded(sized, lambda sizes: shards.even_pack(sizes, 4)).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert len(rows) == len(TEXTS)


def test_pack_is_best_fit_decreasing():
    assert shards.pack([(6, 1), (5, 2), (4, 1), (1, 1)], 10) == [(0, 1), (1, 2), (0, 1), (2, 1)]


def test_fingerprints_estimate_weighted_similarity(spark):
    rows = [(1, "a b c d " * 50), (2, "a b c d " * 50), (3, None), (4, " ")]
    many = [f"w{i}" for i in range(900)]
    rows += [(5, " ".join(many[:600] * 2)), (6, " ".join(many[300:] * 2))]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.fingerprint for r in fingerprints.fingerprints(texts, "doc_id").collect()}
    assert got[1] == got[2] and got[3] == got[4] == "0000" * fingerprints.SAMPLES
    pair = spark.createDataFrame([(got[5], got[6])], "a string, b string")
    # 300 of 900 words are common.
    assert abs(pair.select(fingerprints.likeness("a", "b")).first()[0] - 1 / 3) < 0.2


def test_fingerprints_weigh_a_frequent_word_in_full(spark):
    # The repeated word makes up 600 of 1,000 words, the others differ.
    rows = [(i, "often " * 600 + " ".join(f"{i}-{k}" for k in range(200))) for i in range(2)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.fingerprint for r in fingerprints.fingerprints(texts, "doc_id").collect()}
    pair = spark.createDataFrame([(got[0], got[1])], "a string, b string")
    assert abs(pair.select(fingerprints.likeness("a", "b")).first()[0] - 0.6) < 0.2


def test_fingerprint_report_edits_each_text_with_the_next(spark, tmp_path):
    rows = [(3 * i, text, "x") for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, word string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in fingerprints.fingerprint_report(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for i, text in enumerate(TEXTS):
        text, following, r = text or "", TEXTS[i - 1] or "", got[3 * i]
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        for near, other in ((r.near_edited, edited), (r.near_next, following)):
            a, b = (Counter(re.findall(r"[^\x20\x09-\x0D]+", t)) for t in (text, other))
            same = (a & b).total() / (a | b).total() if a or b else 1
            assert abs(near - same) < 0.3 and (near == same or 0 < same < 1)


def test_quality_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality.quality_report(spark, folder).join(labels, "doc_id").where("held_out").collect()
    good = [r.predicted for r in rows if r.quality == 1]
    bad = [r.predicted for r in rows if r.quality == 0]
    assert sum(good) > 0.97 * len(good) and sum(bad) < 0.15 * len(bad)


def test_quality_without_labels(docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality.scored(docs, quality.fit(docs, labels)).collect()} == {0.5}


def test_quality_learns_from_whole_texts(spark, monkeypatch):
    # Made-up labels: good and bad texts differ in their words; the longest have 100,000 bytes.
    rows = [(i, ("fine words here " if i % 2 else "zq xv 7 kk ") * (10_000 if i < 4 else 20 + i), i % 2) for i in range(60)]
    rows = [(i, text[:100_000], q) for i, text, q in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    seen = []
    whole = quality.CompressionClassifier.__init__

    def spy(self, dictionaries, sizes, labels, good_share):
        seen.extend(sizes[:, 2].tolist())
        whole(self, dictionaries, sizes, labels, good_share)

    monkeypatch.setattr(quality.CompressionClassifier, "__init__", spy)
    model = quality.fit(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    assert len(seen) == 30 and max(seen) == 100_000
    assert all((score > 0.5) == (q == 1) for score, (_, _, q) in zip(model.scores([text for _, text, _ in rows]), rows))
