"""Token counts of whole texts, without keeping the tokens.

Texts are cut before runs of spaces, where no token of the model can reach
across, so a very long text is many short parts. Each batch's distinct parts
are encoded by the sentencepiece library in groups of about equal bytes, and
only their lengths are kept and added up per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.pieces import default_model, spaced_parts
from tillroll.llm.words import byte_batches, utf8

# Bytes of distinct parts that the library encodes in one call.
CALL_BYTES = 1 << 18

TOKEN_LIMIT = 4096


def count_tokens(processor: sentencepiece.SentencePieceProcessor, texts: pa.Array) -> np.ndarray:
    """Tokens of each text as the library gives them, without begin or end; 0 for null.

    For models that add one leading space and keep all others.
    """
    parts, at = spaced_parts(texts)
    coded = parts.dictionary_encode()
    # The library puts the leading space back; without one, a lone space would be lost.
    bare = pc.utf8_slice_codeunits(coded.dictionary, 1)
    _, offsets = utf8(bare)
    lengths = np.ones(len(bare), np.int64)
    for lo, hi in byte_batches(offsets, CALL_BYTES):
        found = processor.encode(bare.slice(lo, hi - lo).to_pylist(), num_threads=1)
        lengths[lo:hi] = [len(tokens) or 1 for tokens in found]
    total = np.concatenate([[0], np.cumsum(lengths[coded.indices.to_numpy()])])
    return np.diff(total[at])


def with_token_counts(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` and ``n_tokens`` in place of the text column; both 0 for a null text."""
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            texts = batch.columns[-1]
            sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            columns = [*batch.columns[:-1], sizes, pa.array(count_tokens(processor, texts))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "n_bytes", "n_tokens"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "n_bytes", "n_tokens")]
    zero = F.lit(0).cast("long")
    schema = docs.select(*kept, zero.alias("n_bytes"), zero.alias("n_tokens")).schema
    return docs.select(*kept, text).mapInArrow(run, schema)


def token_count_report(spark, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and which exceed the context limit."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    counted = with_token_counts(docs, model_path or default_model())
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
