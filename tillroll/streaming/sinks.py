"""Exactly-once sinks for ``foreachBatch``.

Spark replays a micro-batch with the same id after a failure. Every sink here
writes a batch's rows into the partition ``batch=<id>`` with dynamic partition
overwrite, so a replay replaces what a failed attempt may have left, and
readers of earlier batches filter ``batch < id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.files import read_written


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write (or rewrite) the rows of one micro-batch as partition ``batch=<batch_id>``."""
    (
        df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        .hint("rebalance")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of all written batches (or of those before ``before``), without the batch column."""
    df = read_written(spark, path, f"{schema}, batch bigint")
    if before is not None:
        df = df.where(F.col("batch") < F.lit(before))
    return df.drop("batch")
