"""Global ranks without a single-partition window.

A window with no ``partitionBy`` moves every row into one task. To rank all
rows of a large table, ``strict_rank`` instead:

1. collapses the column to its distinct values with their multiplicities and
   checkpoints that table (it is read three times below),
2. cuts the value range into ``buckets`` slices at approximate quantiles of the
   distinct values (a few numbers brought to the driver),
3. ranks values inside each slice with a window partitioned by slice, and
4. adds the number of rows in all earlier slices, a table of ``buckets`` rows.

The result is exact; the quantiles only balance the slices.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.dims import join_null_safe

# Upper bound on slices, and distinct values aimed at per slice.
MAX_BUCKETS = 1000
VALUES_PER_BUCKET = 50_000


def strict_rank(
    df: DataFrame,
    value: str,
    out: str,
    descending: bool = False,
    max_buckets: int = MAX_BUCKETS,
    values_per_bucket: int = VALUES_PER_BUCKET,
) -> DataFrame:
    """Add ``out`` = 1 + number of rows strictly before this row's value.

    Order is ``value`` ascending (or descending) with nulls first, so a null
    value gets rank 1 and every non-null value counts all nulls before it.
    ``value`` must be numeric. Equal values share a rank. The number of slices
    grows with the number of distinct values, up to ``max_buckets``.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("__n")).checkpoint()
    nulls = counts.where(F.col(value).isNull()).agg(F.sum("__n")).first()[0] or 0
    non_null = counts.where(F.col(value).isNotNull()).withColumn(
        "__key", (-F.col(value) if descending else F.col(value)).cast("double")
    )
    distinct = counts.count()
    buckets = min(max_buckets, max(1, -(-distinct // values_per_bucket)))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(non_null.approxQuantile("__key", probs, 1.0 / (4 * buckets)))) if buckets > 1 else []
    if cuts:
        splits = [float("-inf"), *cuts, float("inf")]
        sliced = Bucketizer(splits=splits, inputCol="__key", outputCol="__slice").transform(non_null)
    else:
        sliced = non_null.withColumn("__slice", F.lit(0.0))

    slice_rows = sliced.groupBy("__slice").agg(F.sum("__n").alias("__slice_n"))
    before_slice = slice_rows.select(
        "__slice",
        F.coalesce(
            F.sum("__slice_n").over(Window.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__before_slice"),
    )
    order = F.col(value).desc() if descending else F.col(value).asc()
    in_slice = Window.partitionBy("__slice").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        sliced.withColumn("__before", F.coalesce(F.sum("__n").over(in_slice), F.lit(0)))
        .join(F.broadcast(before_slice), "__slice")
        .select(
            value,
            (F.lit(1 + nulls) + F.col("__before_slice") + F.col("__before")).cast("long").alias(out),
        )
    )
    null_rank = counts.where(F.col(value).isNull()).select(value, F.lit(1).cast("long").alias(out))
    return join_null_safe(df, ranked.unionByName(null_rank), [value], "left")
