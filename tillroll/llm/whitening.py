"""Whitened principal components of vectors.

Sums and centred products are added up where the vectors lie; only the sums of
whole partitions are shuffled. The covariance matrix, whose size depends on the
dimensions alone, is decomposed once and the leading components are sent to all
tasks, which project their vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.eigen import leading_eigenpairs
from tillroll.llm.vectors import is_finite, matrix

COMPONENTS = 8

# Components with less than this share of all variance are rounding noise and left out.
LEAST_SHARE = 1e-12


def _deviations(lists: pa.Array, n: int, sums: np.ndarray) -> np.ndarray:
    """n x - S for each vector x, exact: n times its distance from the mean."""
    return n * matrix(lists, len(sums), np.int64) - sums


def _product_sums(vectors: DataFrame, width: int, rows_of: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of z z', for the rows z that ``rows_of`` makes of ``width`` numbers each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = rows_of(batch.column("vector"))
            total += rows.T @ rows
        i, j = np.triu_indices(width)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "product"])

    parts = vectors.select("vector").mapInArrow(run, "i long, j long, product double")
    out = np.zeros((width, width))
    for row in parts.groupBy("i", "j").agg(F.sum("product").alias("product")).toLocalIterator():
        out[row.i, row.j] = out[row.j, row.i] = row["product"]
    return out


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``.

    ``vectors`` holds ``vec_id, vector`` with arrays of whole numbers. Each row
    gets one row per component, numbered from 1 by falling variance:

    * ``whitened``: the vector less the mean, projected on the component and
      divided by the component's standard deviation
    * ``explained``: the component's share of all variance
    * ``deviation``: sum over the dimensions of (n x - S)^2 for n vectors with
      sums S, the squared distance from the mean without rounding; null where it
      exceeds a long
    * ``identity_error``: the greatest difference between the covariance of all
      whitened vectors and the identity matrix

    Rows with a null vector take no part; repeated rows count and return each
    time. Shorter vectors are followed by zeros. Fewer components come back if
    the vectors vary in fewer directions, and no rows if they are all equal.
    Other columns are ignored.
    """
    spark = vectors.sparkSession
    vectors = vectors.where("vector IS NOT NULL").select("vec_id", "vector")
    entries = vectors.select(F.posexplode("vector").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("sum"))
    found = {row.i: row["sum"] for row in entries.toLocalIterator()}
    n, width = vectors.count(), max(found, default=-1) + 1
    sums = np.array([found.get(i, 0) for i in range(width)], np.int64)

    covariance = _product_sums(vectors, width, lambda lists: _deviations(lists, n, sums) / n) / max(n, 1)
    values, axes = leading_eigenpairs(covariance, components)
    kept = values > LEAST_SHARE * np.trace(covariance)
    values, axes = values[kept], axes[kept]
    shared = spark.sparkContext.broadcast((sums, axes / np.sqrt(values)[:, None]))
    explained = values / np.trace(covariance) if len(values) else values

    def project(lists: pa.Array) -> np.ndarray:
        sums, scaled = shared.value
        return _deviations(lists, n, sums) / n @ scaled.T

    spread = _product_sums(vectors, len(values), project) / max(n, 1)
    error = float(np.abs(spread - np.eye(len(values))).max(initial=0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            off = _deviations(batch.column("vector"), n, shared.value[0])
            if np.abs(off).max(initial=0).astype(float) ** 2 * width < 1 << 63:
                squares = (off**2).sum(1).tolist()
            else:
                squares = [sum(x * x for x in row) for row in off.tolist()]
            squares = [x if x < 1 << 63 else None for x in squares]
            columns = [batch.column("vec_id"), pa.array(squares, pa.int64()), pa.array(project(batch.column("vector")).tolist())]
            columns[2] = columns[2].cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "deviation", "parts"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    rows = vectors.mapInArrow(run, f"vec_id {id_type}, deviation long, parts array<double>")
    shares = F.array(*map(F.lit, explained.tolist())).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("parts").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, "at").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitening_report(spark, data_dir: str) -> DataFrame:
    """The eight leading whitened components of every embedding, with entries as floor(1024 x) + 100000."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(is_finite("embedding"))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024) + 100_000)
    return whitened(rows.select("vec_id", vector.alias("vector")))
