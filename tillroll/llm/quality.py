"""Text quality by compression.

Two zstandard dictionaries are built, one from text labelled good and one from
text labelled bad. A text like the good examples compresses better with the
first. The difference of the two compressed sizes, divided by the larger, and
how far the text compresses at all are turned into a probability by a logistic
calibration. Scoring is one pass over whole texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The classifier is fitted on at most this many labelled texts per class, the
# first by a hash of their id; half build the dictionaries, half calibrate.
SAMPLE_PER_CLASS = 2000
DICTIONARY_BYTES = 32_768
PIECE_BYTES = 4000
LEVEL = 3

# A document is rejected below this probability of being good.
THRESHOLD = 0.3


def _dictionary(texts: list[str]) -> bytes:
    """A dictionary of the texts' common strings, or the texts themselves if they are too few to train on."""
    whole = [text.encode() for text in texts]
    pieces = [data[i : i + PIECE_BYTES] for data in whole for i in range(0, len(data), PIECE_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        content = b"".join(pieces)[:DICTIONARY_BYTES] or b"\0" * 8
        return zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT).as_bytes()


def compressed_sizes(dictionaries: list[bytes], texts: list[str]) -> np.ndarray:
    """For each text its size under each of two dictionaries, and without compression."""
    with_good, with_bad = (
        zstandard.ZstdCompressor(
            level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False
        )
        for d in dictionaries
    )
    rows = np.empty((len(texts), 3))
    for i, text in enumerate(texts):
        data = text.encode()
        rows[i] = len(with_good.compress(data)), len(with_bad.compress(data)), len(data)
    return rows


class CompressionClassifier:
    """Scores texts from 0 (like the bad examples) to 1 (like the good ones)."""

    def __init__(self, dictionaries: list[bytes], sizes: np.ndarray, labels: np.ndarray, good_share: float = 0.5):
        """Calibrate on the ``compressed_sizes`` of labelled texts; ``good_share`` of all texts are expected to be good.

        Without examples of both labels every score is 0.5.
        """
        self.dictionaries = dictionaries
        both = len(set(labels.tolist())) == 2
        inputs = self._inputs(sizes)
        self.weights = _logistic(inputs, labels, good_share) if both else np.zeros(inputs.shape[1])

    @staticmethod
    def _inputs(sizes: np.ndarray) -> np.ndarray:
        good, bad, length = sizes.T
        difference = (bad - good) / np.maximum(bad, good)
        values = [difference, (bad - good) / (length + 1), np.log((good + 8) / (length + 8)), np.log(length + 8) / 10]
        products = [x * y for i, x in enumerate(values) for y in values[i:]]
        return np.column_stack([np.ones(len(sizes)), *values, *products])

    def scores(self, texts: list[str]) -> np.ndarray:
        inputs = self._inputs(compressed_sizes(self.dictionaries, texts))
        return 1 / (1 + np.exp(-np.clip(inputs @ self.weights, -30, 30)))


def _logistic(inputs: np.ndarray, labels: np.ndarray, good_share: float) -> np.ndarray:
    """Weights of a lightly regularised logistic regression, by Newton's method with halved steps.

    The examples with label 1 count for ``good_share`` in total, whatever their number.
    """
    share = np.where(labels == 1, good_share / labels.mean(), (1 - good_share) / (1 - labels.mean()))
    ridge = 1e-3

    def loss(weights: np.ndarray) -> float:
        return share @ np.logaddexp(0, (1 - 2 * labels) * (inputs @ weights)) + ridge / 2 * weights @ weights

    weights = np.zeros(inputs.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        curve = (inputs.T * (share * p * (1 - p))) @ inputs + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, inputs.T @ (share * (labels - p)) - ridge * weights)
        now = loss(weights)
        while loss(weights + step) > now and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> CompressionClassifier:
    """A classifier from ``doc_id, text`` and ``doc_id, quality`` (1 good, 0 bad).

    Uses the whole texts of at most ``per_class`` labelled documents of each
    class. Half of them come to the driver for the dictionaries; the others are
    compressed where they lie, and only their sizes come. Null texts and labels
    other than 0 and 1 are not used.
    """
    order = F.xxhash64("doc_id")
    labels = labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
    good, bad = (labels.where(F.col("quality") == q).orderBy(order, "doc_id").limit(per_class) for q in (1, 0))
    chosen = good.unionByName(bad).dropDuplicates(["doc_id"])
    turn = F.row_number().over(Window.partitionBy("quality").orderBy(order, "doc_id"))
    known = docs.where("text IS NOT NULL").join(F.broadcast(chosen.withColumn("turn", turn % 2)), "doc_id")

    rows = known.where("turn = 1").select("doc_id", "quality", "text").collect()
    rows.sort(key=lambda row: (row.doc_id, row.text))
    dictionaries = [_dictionary([row.text for row in rows if row.quality == q]) for q in (1, 0)]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = compressed_sizes(dictionaries, batch.column(1).to_pylist())
            columns = [batch.column(0), *(pa.array(x) for x in sizes.T)]
            yield pa.RecordBatch.from_arrays(columns, names=["quality", "good", "bad", "length"])

    schema = "quality int, good double, bad double, length double"
    sizes = known.where("turn = 0").select("quality", "text").mapInArrow(measure, schema).collect()
    sizes = np.array(sorted(map(tuple, sizes)), float).reshape(-1, 4)
    share = labels.where("quality IN (0, 1)").agg(F.avg("quality")).first()[0]
    return CompressionClassifier(dictionaries, sizes[:, 1:], sizes[:, 0], 0.5 if share is None else share)


def scored(docs: DataFrame, model: CompressionClassifier, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1; a null text scores as an empty one.

    A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(texts):
        import pandas as pd

        return pd.Series(shared.value.scores(texts.fillna("").tolist()))

    return docs.withColumn(score, probability(text))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: every fifth by checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def quality_report(spark, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of those not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    return scored(docs, fit(docs, labels)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def accepted(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that a classifier fitted on ``labels`` does not reject, with all their columns."""
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.col("text"))
    return scored(whole, fit(docs, labels)).where(F.col("score") >= threshold).select("doc.*")
