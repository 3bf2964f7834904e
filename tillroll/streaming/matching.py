"""Matching order lines with their order headers while both stream in.

Either may come first. Spark keeps both sides in checkpointed state for as long
as a partner may still arrive, and forgets them afterwards. A line that found no
header by then is reported without one.

Spark learns how far a stream has come only from its rows, so the last lines of
a stream that has ended would wait forever. ``close`` therefore delivers a row
that carries nothing but a later time; such rows move both streams on and are
never reported.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.session import RECOMMENDED_CONF
from tillroll.sources.tables import ITEM_COLUMNS, SCHEMAS
from tillroll.streaming.sinks import read_batches, write_batch

WAIT_DAYS = 30

# How far behind the newest row of its stream a row may arrive and still be taken.
DISORDER = dt.timedelta(hours=1)

# One RocksDB store per task holds both sides of the join, which takes a fraction of the
# time of Spark's default of four stores. A query keeps the settings it is started with.
STATE_CONF = {
    "spark.sql.streaming.join.stateFormatVersion": "3",
    "spark.sql.streaming.stateStore.providerClass": RECOMMENDED_CONF["spark.sql.streaming.stateStore.providerClass"],
}

MATCHED_SCHEMA = f"{SCHEMAS['order_items']}, customer_id string, order_date date, status string, matched boolean"


def read_closable(spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000) -> DataFrame:
    """A stream of the Parquet files below ``folder``, oldest first, among them the rows that ``close`` delivers."""
    reader = spark.readStream.schema(f"{SCHEMAS[table]}, closing boolean")
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(f"{folder}/*/*.parquet")


def close(spark: SparkSession, folders: list[str], wait_days: int = WAIT_DAYS) -> None:
    """Tell the streams of all ``folders`` that they have ended, so that no line has to wait any longer."""
    times = [spark.read.schema("ingested_at timestamp").parquet(f"{folder}/*/*.parquet") for folder in folders]
    last = max(found for rows in times if (found := rows.agg(F.max("ingested_at")).first()[0]))
    row = spark.createDataFrame(
        [(last + dt.timedelta(days=wait_days) + 2 * DISORDER, True)], "ingested_at timestamp, closing boolean"
    )
    for folder in folders:
        row.write.parquet(f"{folder}/closing-{uuid.uuid4().hex}")


def _matched(items: DataFrame, headers: DataFrame, wait_days: int = WAIT_DAYS) -> DataFrame:
    """Each line, closing rows included, with every header of its order that came at most ``wait_days`` before or after it.

    A line without any gives one row with ``matched`` false. Days have 24
    hours if the session's time zone is UTC, as recommended.
    """
    wait, late = F.expr(f"INTERVAL '{wait_days}' DAY"), f"{int(DISORDER.total_seconds())} seconds"
    # Lines without an order id match nothing; the second key spreads them over all tasks.
    spread = F.when(F.col("order_id").isNull(), F.xxhash64("order_item_id", "product_id", "ingested_at"))
    lines = items.withWatermark("ingested_at", late).withColumn("spread", F.coalesce(spread, F.lit(0).cast("long")))
    # Closing rows must get as far as the join to move time on, so nothing here may let Spark drop null ids before.
    orders = headers.withWatermark("ingested_at", late).select(
        F.coalesce("order_id", F.lit("")).alias("header_id"),
        F.when(F.col("order_id").isNull(), -1).otherwise(0).cast("long").alias("header_spread"),
        F.col("ingested_at").alias("header_at"),
        "customer_id",
        "order_date",
        "status",
    )
    near = (F.col("header_at") >= F.col("ingested_at") - wait) & (F.col("header_at") <= F.col("ingested_at") + wait)
    same = (F.col("order_id") == F.col("header_id")) & (F.col("spread") == F.col("header_spread"))
    return lines.join(orders, same & near, "left").withColumn("matched", F.col("header_id").isNotNull())


def start_match_order_lines(
    items: DataFrame, headers: DataFrame, out: str, checkpoint: str, wait_days: int = WAIT_DAYS
) -> StreamingQuery:
    """Append matched lines as they match, and unmatched ones once their wait is over.

    Takes what has arrived in both streams of ``read_closable`` and stops. Started
    again with the same checkpoint it goes on from there; a repeated batch
    replaces itself.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        lines = batch.where("closing IS NULL").select(*ITEM_COLUMNS, "customer_id", "order_date", "status", "matched")
        write_batch(lines, f"{out}/lines", batch_id)

    stream = _matched(items, headers, wait_days).writeStream.outputMode("append").foreachBatch(sink)
    conf = items.sparkSession.conf
    earlier = {key: conf.get(key) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        conf.set(key, value)
    try:
        return stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for key, value in earlier.items():
            conf.set(key, value)


def read_matched_lines(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/lines", MATCHED_SCHEMA)


MATCHED_LINES_SQL = """
WITH pairs AS (
  SELECT i.*, h.customer_id, h.order_date, h.status, h.order_id IS NOT NULL AS matched
  FROM order_items i LEFT JOIN order_headers h
    ON i.order_id = h.order_id
   AND epoch_us(h.ingested_at) BETWEEN epoch_us(i.ingested_at) - 2592000000000
                                   AND epoch_us(i.ingested_at) + 2592000000000)
SELECT order_item_id, order_id, product_id, quantity, price, ingested_at, customer_id, order_date, status, matched
FROM pairs
"""
