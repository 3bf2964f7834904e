"""Replay a table as a stream: cut it by time into chunks and deliver one after another.

All chunks are written by one distributed job, each as many files. Delivering a
chunk renames its folder into the folder that the stream reads. Rows of the same
time always share a chunk, so a landing delivery stays whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stage(df: DataFrame, order_col: str, folder: str, chunks: int = 8) -> list[str]:
    """Write ``df`` in chunks by ``order_col`` below ``folder``; return their folders in order of time."""
    micros = F.unix_micros(F.col(order_col)).cast("double")
    shares = [i / chunks for i in range(1, chunks)]
    bounds = sorted(set(df.select(micros.alias("t")).approxQuantile("t", shares, 0.001))) if shares else []
    chunk = sum((F.when(micros > bound, 1).otherwise(0) for bound in bounds), F.lit(0))
    df.withColumn("chunk", chunk).write.partitionBy("chunk").parquet(folder)
    return [f"{folder}/chunk={number}" for number in range(len(bounds) + 1)]


def deliver(spark: SparkSession, chunk: str, source: str) -> None:
    """Move a chunk's folder below ``source``; a chunk without rows has none."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(chunk).getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path(source))
    if files.exists(path(chunk)) and not files.rename(path(chunk), path(f"{source}/{chunk.rsplit('=', 1)[1]}")):
        raise OSError(f"cannot move {chunk} to {source}")
