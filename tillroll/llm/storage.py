"""Intermediate tables, written to the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and return it read back.

    This cuts the lineage, so that a lost executor costs only the tasks it ran,
    and makes values such as partition numbers final. The folder is new for each
    call and the file system removes it when the session's JVM ends.
    """
    spark = df.sparkSession
    path = work_dir(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def with_position(df: DataFrame, *order, name: str = "position") -> DataFrame:
    """Add ``name``: each row's number from 0 without gaps in the given order.

    Rows are range-partitioned and sorted, so no task holds more than its range;
    the ranges' row counts (one row per partition) are then summed up. ``order``
    should tell all rows apart where the numbers must be the same in each run.
    """
    ranged = saved(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()),
        "ordered",
    )
    # The id holds the partition above bit 33 and the row's number within it below.
    part = F.shiftright("_at", 33)
    ends = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    runs = ends.agg(F.sort_array(F.collect_list(F.struct("_part", "_rows"))).alias("runs")).first().runs
    before, starts = 0, []
    for run in runs:
        starts.append((run["_part"], before))
        before += run["_rows"]
    offsets = df.sparkSession.createDataFrame(starts, "_part long, _before long")
    return (
        ranged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1))
        .drop("_part", "_before", "_at")
    )
