"""File sources and sinks: CSV and Parquet, plain or partitioned, and their footprint.

All writes go through Spark's writers, so every executor writes its own part
files and nothing passes through the driver. CSV copies are ordinary CSV and read back
exactly as written: a null is an empty field and an empty text a pair of quotes,
quotes inside texts are doubled, line breaks and edge spaces are kept, and
timestamps have microseconds and an offset. Only a table of a single column
can't keep its nulls, as they would be blank lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_WRITE_OPTIONS = {**_CSV_OPTIONS, "lineSep": "\n", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "mode": "FAILFAST",
    # The reader takes an empty field for this text, and the text for null. By default it takes
    # quoted empty fields for null, too; Unicode reserves U+FFFF, so no text should hold it.
    "nullValue": "\uffff",
    "emptyValue": "",
}


def read_csv(spark: SparkSession, path: str, schema: str | None = None, multi_line: bool = True) -> DataFrame:
    """Read CSV with a header. With no ``schema`` the types are inferred (an extra pass).

    Values may hold line breaks, so each file is read by one task. Where none
    does, ``multi_line=False`` lets Spark split large files.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multi_line).lower())
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet rows under ``path``; none before the first write. Any other read error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.options(**CSV_WRITE_OPTIONS).mode(mode).csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


# Stands for an empty text in a folder's name, where Spark would write null. Texts
# that begin with it get another one in front.
EMPTY = "~"


def write_partitioned(df: DataFrame, path: str, by: str, fmt: str = "csv", mode: str = "overwrite") -> None:
    """One folder per distinct value of the text column ``by``; nulls get Spark's default-partition folder.

    The overwrite is static, so it replaces the whole target and stale
    partitions disappear. A rebalance on the partition column lets adaptive
    execution write each partition from few tasks, splitting large ones.
    """
    named = F.col(by).startswith(EMPTY) | (F.col(by) == "")
    df = df.withColumn(by, F.when(named, F.concat(F.lit(EMPTY), F.col(by))).otherwise(F.col(by)))
    writer = df.hint("rebalance", by).write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(by)
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt}")


def read_partitioned(spark: SparkSession, path: str, schema: str, by: str) -> DataFrame:
    """A CSV copy of ``write_partitioned``. Filters on ``by`` choose the folders to read."""
    stored = F.when(F.col(by).startswith(EMPTY), F.substring(by, 2, 2**31 - 1)).otherwise(F.col(by))
    return read_csv(spark, path, schema).withColumn(by, stored)


def storage_footprint(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Per dataset: number of data files, their total bytes and size in KiB (two decimals).

    Files are listed by Spark's binary-file source without reading their
    content; hidden files such as ``_SUCCESS`` and checksums are skipped.
    """
    parts = []
    for name, path in paths.items():
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(path)
            .select("length")
            .agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"))
        )
        parts.append(files.select(F.lit(name).alias("dataset"), "files", F.col("bytes").cast("bigint").alias("bytes")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("size_kb", F.round(F.col("bytes") / F.lit(1024.0), 2))
