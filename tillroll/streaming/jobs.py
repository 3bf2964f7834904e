"""Streaming jobs over order lines, the status change feed and landing files.

Each job takes streaming DataFrames (plus static tables where a stream is
enriched), an output folder and a checkpoint folder, and returns the started
``StreamingQuery``. With the default ``availableNow`` trigger a job processes
everything that has arrived, in micro-batches, and stops; started again with
the same checkpoint it resumes where it stopped. Results are read with the
matching ``read_*`` function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.columns import money, safe_ratio, utc_midnight
from tillroll.operators.dims import MAX_BROADCAST_ROWS, join_null_safe
from tillroll.operators.lines import order_lines
from tillroll.plans import keyed
from tillroll.sources import landing as ld
from tillroll.sources.tables import ITEM_COLUMNS, SCHEMAS
from tillroll.streaming.sinks import read_batches, write_batch


def read_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``, read with ``table``'s schema, oldest first."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _start(df_writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = df_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _keep_current(path: str, keys: list[str]):
    """Store each batch's changed keys in the keyed table at ``path``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        keyed.write_changes(batch.sparkSession, path, batch, keys)

    return sink


# Revenue by status ---------------------------------------------------------


def start_revenue_by_status(items: DataFrame, headers: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Running revenue, line count and priced-line count per status, in checkpointed state."""
    totals = order_lines(headers, items).groupBy("status").agg(
        F.sum("revenue").alias("total_revenue"),
        F.count(F.lit(1)).alias("order_count"),
        F.count("revenue").alias("priced_lines"),
    )
    return _start(
        totals.writeStream.outputMode("update").foreachBatch(_keep_current(f"{out}/totals", ["status"])), checkpoint
    )


def read_revenue_by_status(spark: SparkSession, out: str) -> DataFrame:
    t = keyed.read_current(spark, f"{out}/totals", ["status"])
    return t.select(
        "status",
        money("total_revenue").alias("total_revenue"),
        "order_count",
        safe_ratio("total_revenue", "priced_lines").alias("avg_order_value"),
    )


# Customer spend --------------------------------------------------------------


def start_customer_spend(items: DataFrame, headers: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Each customer's spend, lines and latest order date; each batch stores the changed customers."""
    spend = order_lines(headers, items).groupBy("customer_id").agg(
        F.sum("revenue").alias("spend"),
        F.count(F.lit(1)).alias("lines"),
        F.max("order_date").alias("last_order_date"),
    )
    return _start(
        spend.writeStream.outputMode("update").foreachBatch(_keep_current(f"{out}/customer_spend", ["customer_id"])),
        checkpoint,
    )


def read_customer_spend(spark: SparkSession, out: str) -> DataFrame:
    t = keyed.read_current(spark, f"{out}/customer_spend", ["customer_id"])
    return t.select("customer_id", money("spend").alias("spend"), "lines", "last_order_date")


# Line deduplication ------------------------------------------------------------

ITEM_SCHEMA = SCHEMAS["order_items"]


def _dedup_batch(out: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = F.min(F.struct("ingested_at", "quantity", "price", "order_id", "product_id")).alias("f")
        keyed = (
            batch.where(F.col("order_item_id").isNotNull())
            .groupBy("order_item_id")
            .agg(first)
            .select("order_item_id", "f.order_id", "f.product_id", "f.quantity", "f.price", "f.ingested_at")
        )
        seen = read_batches(spark, f"{out}/lines", ITEM_SCHEMA, before=batch_id).select("order_item_id")
        # The ids of a small batch are broadcast to the history, which then is not shuffled.
        ids = batch.select("order_item_id")
        if ids.count() <= MAX_BROADCAST_ROWS:
            seen = seen.join(F.broadcast(ids), "order_item_id", "left_semi")
        fresh = keyed.join(seen, "order_item_id", "left_anti")
        passing = fresh.unionByName(batch.where(F.col("order_item_id").isNull()).select(*ITEM_COLUMNS))
        write_batch(passing, f"{out}/lines", batch_id)

    return sink


def start_dedup_order_items(items: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Pass each line id once: the first version to arrive; rows without an id always pass.

    The lines that passed are partitioned by batch and are the memory of seen
    ids, which so survives restarts and grows on storage, not in the state store.
    """
    return _start(items.writeStream.foreachBatch(_dedup_batch(out)), checkpoint)


def read_dedup_order_items(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/lines", ITEM_SCHEMA).select(*ITEM_COLUMNS)


# Order status state -----------------------------------------------------------


def start_order_status_state(updates: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Per order, the applied event with the latest update time (ties: larger event id).

    Copies of an event (same id) are dropped by Spark's streaming
    deduplication; the per-order state is a max over a struct, so an older
    event arriving late never replaces a newer one.
    """
    state = (
        updates.dropDuplicates(["event_id"])
        .where(F.col("status").isNotNull())
        .groupBy("order_id")
        .agg(F.max(F.struct("updated_at", "event_id", "status")).alias("s"), F.count(F.lit(1)).alias("events"))
        .select("order_id", F.col("s.status").alias("status"), F.col("s.updated_at").alias("updated_at"), "events")
    )
    return _start(
        state.writeStream.outputMode("update").foreachBatch(_keep_current(f"{out}/order_status", ["order_id"])),
        checkpoint,
    )


def read_order_status_state(spark: SparkSession, out: str) -> DataFrame:
    state = keyed.read_current(spark, f"{out}/order_status", ["order_id"])
    return state.select("order_id", "status", "updated_at", "events")


# Hourly status changes ---------------------------------------------------------

HOURLY_KEYS = ["window_start", "status"]
HOURLY_EVENTS_SCHEMA = "event_id bigint, window_start timestamp, status string"
FINAL_HOURS_SCHEMA = "window_start timestamp, status string, events bigint"


def _hourly_batch(out: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        admitted = F.col("received_at") <= F.col("w.end") + F.expr("INTERVAL 48 HOURS")
        # Times pass through Python as numbers, which no time zone of the machine can change.
        earliest, received_until = (
            F.timestamp_micros(F.lit(micros).cast("bigint"))
            for micros in batch.agg(
                F.min(F.when(admitted, F.unix_micros("w.start"))), F.max(F.unix_micros("received_at"))
            ).first()
        )
        events = batch.where(admitted).select("event_id", F.col("w.start").alias("window_start"), "status")
        write_batch(events, f"{out}/events", batch_id)
        # Hours before the batch's first one keep their counts, so their events are not counted again.
        recent = read_batches(spark, f"{out}/events", HOURLY_EVENTS_SCHEMA, before=batch_id + 1).where(
            F.col("window_start") >= earliest
        )
        counts = recent.groupBy(*HOURLY_KEYS).agg(F.count_distinct("event_id").alias("events"))
        keyed.write_changes(spark, f"{out}/hourly_changes", counts, HOURLY_KEYS)
        closed = read_hourly_status_changes(spark, out).where(
            F.col("window_start") + F.expr("INTERVAL 50 HOURS") <= received_until
        )
        done = read_batches(spark, f"{out}/final", FINAL_HOURS_SCHEMA, before=batch_id).select(*HOURLY_KEYS)
        write_batch(join_null_safe(closed, done, HOURLY_KEYS, "left_anti"), f"{out}/final", batch_id)

    return sink


def start_hourly_status_changes(updates: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Distinct events per (hour of update time, status), admitting events received up to 48 h late.

    Admission is decided per event: received no later than 48 hours after its
    hour ends. Admitted events are stored by batch and are the memory of seen
    ids. Each batch counts the hours from its earliest one on anew, which are
    few, as older events are too late; the job keeps no streaming state. Events
    arrive in the order in which they were received, so an hour's counts can no
    longer change once the stream has passed its lateness limit. One hour later,
    to allow for some disorder, they are recorded in ``final``, once.
    """
    hours = updates.select("event_id", "status", "received_at", F.window("updated_at", "1 hour").alias("w"))
    return _start(hours.writeStream.foreachBatch(_hourly_batch(out)), checkpoint)


def read_hourly_status_changes(spark: SparkSession, out: str) -> DataFrame:
    counts = keyed.read_current(spark, f"{out}/hourly_changes", HOURLY_KEYS)
    return counts.select("window_start", "status", "events")


def read_final_hours(spark: SparkSession, out: str) -> DataFrame:
    """Windows already past their lateness limit, each emitted once with its final counts."""
    return read_batches(spark, f"{out}/final", FINAL_HOURS_SCHEMA)


# Daily revenue with a lateness cutoff ------------------------------------------


PARTIAL_SCHEMA = "order_date date, revenue decimal(33,2), lines bigint, late_lines bigint"


def start_daily_revenue_late_cutoff(
    items: DataFrame, headers: DataFrame, out: str, checkpoint: str, allowed_days: int = 7
) -> StreamingQuery:
    """Daily revenue of lines loaded at most ``allowed_days`` after their order day ends.

    Lateness is decided per line from its own load time, so it does not depend
    on batch boundaries or on the order in which lines arrive. Each micro-batch
    adds one partial row per order day (on-time revenue and lines, late lines);
    the job keeps no streaming state at all. Because lines arrive in load
    order, a day can receive no more on-time lines once the stream's load time
    passes the day's cutoff: the day is then recorded in ``final`` with its
    totals, once. Late lines keep being counted after that.
    """
    lines = order_lines(headers, items).where(F.col("order_date").isNotNull())
    cutoff = utc_midnight(F.date_add("order_date", allowed_days + 1))
    flagged = lines.select("order_date", "revenue", "ingested_at", (F.col("ingested_at") <= cutoff).alias("on_time"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        partial = batch.groupBy("order_date").agg(
            F.sum(F.when(F.col("on_time"), F.col("revenue"))).cast("decimal(33,2)").alias("revenue"),
            F.count(F.when(F.col("on_time"), 1)).alias("lines"),
            F.count(F.when(~F.col("on_time"), 1)).alias("late_lines"),
        )
        write_batch(partial, f"{out}/partials", batch_id)
        write_batch(batch.agg(F.max("ingested_at").alias("loaded_until")), f"{out}/progress", batch_id)
        loaded_until = read_batches(spark, f"{out}/progress", "loaded_until timestamp", before=batch_id + 1)
        done = read_batches(spark, f"{out}/final", PARTIAL_SCHEMA, before=batch_id).select("order_date")
        totals = read_batches(spark, f"{out}/partials", PARTIAL_SCHEMA, before=batch_id + 1).groupBy("order_date").agg(
            money(F.sum("revenue")).alias("revenue"),
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("late_lines").cast("bigint").alias("late_lines"),
        )
        horizon = loaded_until.agg(F.max("loaded_until")).first()[0]
        closing = totals.join(done, "order_date", "left_anti").where(
            utc_midnight(F.date_add("order_date", allowed_days + 1)) < F.lit(horizon)
        )
        write_batch(closing, f"{out}/final", batch_id)

    return _start(flagged.writeStream.foreachBatch(sink), checkpoint)


def read_daily_revenue_late_cutoff(spark: SparkSession, out: str) -> DataFrame:
    """Per order day: on-time revenue and lines, and late lines, over everything streamed so far."""
    partials = read_batches(spark, f"{out}/partials", PARTIAL_SCHEMA)
    return partials.groupBy("order_date").agg(
        money(F.sum("revenue")).alias("revenue"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("late_lines").cast("bigint").alias("late_lines"),
    )


def read_final_days(spark: SparkSession, out: str) -> DataFrame:
    """Days whose on-time totals are final, with the totals at the time they closed."""
    return read_batches(spark, f"{out}/final", PARTIAL_SCHEMA)


# Landing files -------------------------------------------------------------------

DELIVERY_SCHEMA = "source_file string, received_at timestamp"
LOADED_SCHEMA = (
    "source_file string, line_no bigint, order_item_id string, order_id string, product_id string, "
    "quantity int, price decimal(12,2)"
)
QUARANTINE_SCHEMA = "source_file string, line_no bigint, feed string, reason string, line string"


def _landing_batch(out: str, feed: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(F.col("source_file").startswith(f"landing/{feed}/"))
        known = read_batches(spark, f"{out}/deliveries", DELIVERY_SCHEMA, before=batch_id)
        first_seen = rows.select("source_file", "received_at").distinct().join(
            known.select("source_file").distinct(), "source_file", "left_anti"
        )
        parsed = ld.parse_feed(rows, feed).where(~F.col("redelivery")).join(
            first_seen, ["source_file", "received_at"], "left_semi"
        ).persist()
        accepted = parsed.where(F.col("reason").isNull()).select(
            "source_file", "line_no", *[n for n, _ in ld.FEEDS[feed]]
        )
        rejected = parsed.where(F.col("reason").isNotNull()).select(
            "source_file", "line_no", F.lit(feed).alias("feed"), "reason", "line"
        )
        write_batch(accepted, f"{out}/loaded", batch_id)
        write_batch(rejected, f"{out}/quarantine", batch_id)
        parsed.unpersist()
        write_batch(rows.select("source_file", "received_at").distinct(), f"{out}/deliveries", batch_id)

    return sink


def start_landing_ingest(landing: DataFrame, out: str, checkpoint: str, feed: str = "order_items") -> StreamingQuery:
    """Load each landed file's first delivery as typed rows and quarantine its bad lines.

    A delivery must arrive whole within one micro-batch. Delivered files are
    remembered in a table, so a redelivery in any later batch is ignored.
    """
    return _start(landing.writeStream.foreachBatch(_landing_batch(out, feed)), checkpoint)


def read_landing_ingest(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/loaded", LOADED_SCHEMA)


def read_landing_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)
