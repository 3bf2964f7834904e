"""Scoring texts with an n-gram model learned from the same collection.

The model is a weighted backoff automaton. A state is the words just read, two
at most. It has an arc to each word that followed them in training, weighted
with the smoothed probability, and a failure arc to the state without its
earliest word, taken for all other words. One traversal from left to right
carries the state and adds up weights.

With c(v w) the count of word w in state v and P(w) its probability one state
further down, an arc weighs log10((c(v w) + m P(w)) / (c(v) + m)) and the failure
arc log10(m / (c(v) + m)), so that each state's probabilities add up to one.

No task needs the whole automaton. Texts are turned into blocks of word numbers
once; a block asks for the counts of its own distinct words and word runs, which
also carry its share of the training counts, and gets back the totals in the
order asked. So a frequent word costs no more than a rare one, and the traffic
follows the input.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import saved
from tillroll.llm.words import hashed_words, mix

# Words of the longest run that is counted.
ORDER = 3

# Weight m of the probabilities one state further down, in observations.
PRIOR = 20.0

# Keys whose counts are added up in one task, at most and before repeated ones are merged.
SLICE_KEYS = 1 << 22

# Keys below this are words, with 60 bits of their hash. Apart from each other both kinds compress better.
RUNS = np.uint64(1 << 60)

# Longer runs keep so many bits of their hash beyond those that number all of them:
# one in 65,000 is taken for another.
SPARE_BITS = 16

# What stands for the end of each text among the words, and for what lies before its start.
END, START = np.uint64(1), np.uint64(2)

BLOCKS = """block long, doc_ids array<long>, training array<boolean>, sizes array<long>,
words binary, places binary, tokens long, starts long"""


def training(doc_id: str = "doc_id") -> Column:
    """Whether a document is learned from: all but every fifth by checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 != 1, F.lit(True))


def _small(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0, compressed, in as few bytes each as the greatest needs."""
    return zstandard.compress(numbers.astype(np.min_scalar_type(numbers.max(initial=0))), 1)


def _numbers(data: bytes, count: int) -> np.ndarray:
    """What ``_small`` made of ``count`` numbers."""
    data = zstandard.decompress(data)
    return np.frombuffer(data, f"u{len(data) // count}").astype(np.int64)


def _packed(keys: np.ndarray) -> bytes:
    """Sorted keys as their differences, compressed, all first bytes first, so that the common zeros lie together."""
    return zstandard.compress(np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T)
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64)


def _blocks(docs: DataFrame) -> DataFrame:
    """Texts of about equal bytes together as one row of word numbers; a longer text has a row of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, hashes, at in hashed_words(batch.column("text")):
                tokens = np.insert(hashes, at[1:], END)
                words, places = np.unique(tokens, return_inverse=True)
                rows = batch.slice(first, len(at) - 1)
                learned = rows.column("training")
                columns = {
                    "block": [block],
                    "doc_ids": [rows.column("doc_id").to_pylist()],
                    "training": [learned.to_pylist()],
                    "sizes": [np.diff(at) + 1],
                    "words": [_packed(words)],
                    "places": [_small(places)],
                    "tokens": [len(tokens)],
                    "starts": [learned.true_count],
                }
                yield pa.RecordBatch.from_pydict(columns)
                block += 1

    return docs.select("doc_id", "text", "training").mapInArrow(run, BLOCKS)


def _runs(row: dict, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's keys for the runs of 1 to ``ORDER`` words that end at each token, one row per length.

    Also where each text begins among the tokens, and their sizes. Keys of runs of
    several words have the given number of ``bits``.
    """
    sizes = np.asarray(row["sizes"])
    begins = np.cumsum(sizes) - sizes
    tokens = _unpacked(row["words"])[_numbers(row["places"], row["tokens"])]
    keys = np.empty((ORDER, len(tokens)), np.uint64)
    keys[0] = tokens
    before = tokens
    for k in range(1, ORDER):
        before = np.roll(before, 1)
        before[begins] = START
        keys[k] = mix(keys[k - 1] * np.uint64(0x9E3779B97F4A7C15) + before)
    keys[0] >>= np.uint64(4)
    keys[1:] = RUNS + (keys[1:] - (keys[1:] >> np.uint64(4)) >> np.uint64(64 - bits) << np.uint64(64 - bits))
    return keys, begins, sizes


def _asked(blocks: DataFrame, slices: int, bits: int) -> DataFrame:
    """Per block and slice of the keys: the block's keys with their counts in its training texts.

    A key's slice is its place in the range of all keys.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            runs, _, sizes = _runs(row, bits)
            keys, places = np.unique(runs, return_inverse=True)
            learned = np.tile(np.repeat(np.array(row["training"], bool), sizes), ORDER)
            counts = np.bincount(places.ravel()[learned], minlength=len(keys))
            part = ((keys >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64)
            cuts = np.flatnonzero(np.diff(part, prepend=-1, append=slices))
            ranges = [slice(lo, hi) for lo, hi in zip(cuts, cuts[1:])]
            columns = {
                "slice": part[cuts[:-1]],
                "block": np.full(len(ranges), row["block"]),
                "keys": [_packed(keys[r]) for r in ranges],
                "counts": [_small(counts[r]) for r in ranges],
            }
            yield pa.RecordBatch.from_pydict(columns)

    return blocks.mapInArrow(ask, "slice long, block long, keys binary, counts binary")


def _answered(asked: DataFrame) -> DataFrame:
    """Per block and slice the total counts of the keys asked for, in their order, and sums over the slice."""

    def total(table: pa.Table) -> pa.Table:
        keys = [_unpacked(x.as_py()) for x in table["keys"]]
        sizes = [len(k) for k in keys]
        counts = np.concatenate([_numbers(x.as_py(), n) for x, n in zip(table["counts"], sizes)])
        known, places = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(places, counts, len(known)).astype(np.int64)
        words = totals[known < RUNS]
        first = np.arange(len(keys)) == 0
        return pa.table(
            {
                "slice": table["slice"],
                "block": table["block"],
                "size": pa.array(sizes, pa.int64()),
                "totals": pa.array([_small(x) for x in np.split(totals[places], np.cumsum(sizes)[:-1])], pa.binary()),
                "tokens": pa.array(first * words.sum()),
                "words": pa.array(first * np.count_nonzero(words)),
            }
        )

    schema = "slice long, block long, size long, totals binary, tokens long, words long"
    return asked.groupBy("slice").applyInArrow(total, schema)


def scored(docs: DataFrame, prior: float = PRIOR) -> DataFrame:
    """Scores of ``doc_id, text, training``: texts with ``training`` are learned from, all are scored.

    Returns ``doc_id, training, n_tokens, n_known, train_tokens, base_score,
    score``. Words are runs of bytes other than ASCII white space, A-Z as a-z;
    each text ends with one more token. ``n_known`` tokens occur in training.
    ``base_score`` adds log10((c + 0.5) / (N + 0.5 (V + 1))) for a token's count c
    among N training tokens of V kinds; ``score`` is the automaton's log10
    probability. A null text is an empty one: just its end. A null ``training``
    counts as false. Repeated rows count and return each time; other columns are
    ignored.
    """
    blocks = saved(_blocks(docs.withColumn("training", F.coalesce("training", F.lit(False)))), "blocks")
    size = blocks.agg(F.sum("tokens").alias("tokens"), F.sum("starts").alias("starts")).first()
    most = ORDER * (size.tokens or 1)
    slices, bits = math.ceil(most / SLICE_KEYS), min(SPARE_BITS + most.bit_length(), 60)
    starts = size.starts or 0
    answers = saved(_answered(_asked(blocks, slices, bits)), "counts")
    sums = answers.agg(F.sum("tokens").alias("tokens"), F.sum("words").alias("words")).first()
    n, kinds = sums.tokens or 0, sums.words or 0

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        (row,) = texts.to_pylist()
        runs, begins, sizes = _runs(row, bits)
        _, places = np.unique(runs, return_inverse=True)
        parts = counts.sort_by("slice")
        totals = np.concatenate([_numbers(x.as_py(), k.as_py()) for x, k in zip(parts["totals"], parts["size"])])
        seen = totals[places.reshape(runs.shape)]
        base = np.log10((seen[0] + 0.5) / (n + 0.5 * (kinds + 1)))
        weight = base
        for shorter, longer in zip(seen, seen[1:]):
            # The state is the run that ended one token earlier, or the start.
            state = np.roll(shorter, 1)
            state[begins] = starts
            arc = np.log10((longer + prior * 10**weight) / (state + prior))
            failure = np.log10(prior / (state + prior))
            weight = np.where(longer > 0, arc, failure + weight)
        return pa.table(
            {
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "training": pa.array(row["training"], pa.bool_()),
                "n_tokens": pa.array(sizes),
                "n_known": pa.array(np.add.reduceat((seen[0] > 0).astype(np.int64), begins)),
                "train_tokens": pa.array(np.full(len(sizes), n)),
                "base_score": pa.array(np.add.reduceat(base, begins)),
                "score": pa.array(np.add.reduceat(weight, begins)),
            }
        )

    schema = "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    counts = answers.select("block", "slice", "size", "totals").groupBy("block")
    return blocks.groupBy("block").cogroup(counts).applyInArrow(score, schema)


def language_model_report(spark, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of those not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", training().alias("training"))
    return scored(docs).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
