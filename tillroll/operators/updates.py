"""The order status change feed and line versions.

Current states are picked with a ``max`` over a struct of the ordering fields,
an ordinary aggregate that Spark reduces on the map side; a window would sort
all rows of a key in one task. Struct comparison puts nulls lowest, which is
the tie-break order these reports use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import month_start, status_is, utc_date
from tillroll.session import shared_dir


def applied_events(updates: DataFrame) -> DataFrame:
    """Status events with a status, one per event id (rows sharing an id are copies)."""
    return updates.where(F.col("status").isNotNull()).dropDuplicates(["event_id"])


def current_order_status(headers: DataFrame, updates: DataFrame) -> DataFrame:
    """Each order's current status: its newest event, else its newest header row."""
    base = (
        headers.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max(F.struct("ingested_at", F.col("status").isNotNull().alias("has"), "status")).alias("h"))
    )
    latest = (
        applied_events(updates)
        .groupBy("order_id")
        .agg(F.max(F.struct("updated_at", "event_id", "status")).alias("e"))
    )
    has_event = F.col("e").isNotNull()
    return base.join(latest, "order_id", "left").select(
        "order_id",
        F.when(has_event, F.col("e.status")).otherwise(F.col("h.status")).alias("status"),
        F.when(has_event, F.col("e.updated_at")).otherwise(F.col("h.ingested_at")).alias("status_at"),
        F.when(has_event, F.lit("update")).otherwise(F.lit("header")).alias("source"),
    )


APPLY_ORDER_UPDATES_SQL = """
WITH base AS (
  SELECT order_id, status, ingested_at,
         ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, status DESC NULLS LAST) AS rn
  FROM order_headers WHERE order_id IS NOT NULL),
ev AS (SELECT DISTINCT event_id, order_id, status, updated_at FROM order_updates WHERE status IS NOT NULL),
le AS (
  SELECT order_id, status, updated_at,
         ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at DESC, event_id DESC) AS rn
  FROM ev)
SELECT b.order_id,
       CASE WHEN le.order_id IS NOT NULL THEN le.status ELSE b.status END AS status,
       CASE WHEN le.order_id IS NOT NULL THEN le.updated_at ELSE b.ingested_at END AS status_at,
       CASE WHEN le.order_id IS NOT NULL THEN 'update' ELSE 'header' END AS source
FROM base b LEFT JOIN le ON b.order_id = le.order_id AND le.rn = 1
WHERE b.rn = 1
"""


def status_transition_counts(updates: DataFrame, partitions: int | None = None) -> DataFrame:
    """Counts of (previous status, status) over consecutive events of each order.

    Events are range-partitioned on (order, update time, event id), so even an
    order with a huge number of events is spread over several partitions, and
    checkpointed so the partition ids stay fixed. Inside a partition the
    previous event is a window lag; for the first event of an order in a
    partition it is the order's last event in the nearest earlier partition,
    found in a table of one row per (partition, order).
    """
    spark = updates.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    events = (
        applied_events(updates)
        .select("order_id", "updated_at", "event_id", "status")
        .repartitionByRange(n, "order_id", "updated_at", "event_id")
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    local = Window.partitionBy("part", "order_id").orderBy("updated_at", "event_id")
    moves = events.select(
        "part", "order_id", "status", F.lag("status").over(local).alias("prev"), F.row_number().over(local).alias("k")
    )
    last_in_part = events.groupBy("part", "order_id").agg(
        F.max(F.struct("updated_at", "event_id", "status")).alias("last")
    )
    carried = last_in_part.select(
        "part",
        "order_id",
        F.lag(F.col("last.status")).over(Window.partitionBy("order_id").orderBy("part")).alias("carried"),
    )
    joined = moves.join(carried, ["part", "order_id"], "left")
    from_status = F.when(F.col("k") == 1, F.col("carried")).otherwise(F.col("prev"))
    return joined.groupBy(from_status.alias("from_status"), F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("order_id").alias("orders")
    )


STATUS_TRANSITION_COUNTS_SQL = """
WITH ev AS (SELECT DISTINCT event_id, order_id, status, updated_at FROM order_updates WHERE status IS NOT NULL),
t AS (
  SELECT order_id, LAG(status) OVER (PARTITION BY order_id ORDER BY updated_at, event_id) AS from_status,
         status AS to_status FROM ev)
SELECT from_status, to_status, COUNT(*) AS transitions, COUNT(DISTINCT order_id) AS orders
FROM t GROUP BY from_status, to_status
"""


def shipping_lead_time(headers: DataFrame, updates: DataFrame) -> DataFrame:
    """Per order month: shipped orders, mean and longest days from order to first shipment."""
    shipped = (
        updates.where(status_is("status", "SHIPPED"))
        .groupBy("order_id")
        .agg(F.min("updated_at").alias("first_shipped"))
    )
    orders = (
        headers.where(F.col("order_id").isNotNull() & F.col("order_date").isNotNull())
        .select("order_id", "order_date")
        .distinct()
    )
    lead = F.datediff(utc_date("first_shipped"), F.col("order_date"))
    return (
        orders.join(shipped, "order_id")
        .select(month_start("order_date").alias("month"), lead.alias("lead"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("shipped_orders"),
            F.avg("lead").cast("double").alias("avg_lead_days"),
            F.max("lead").cast("int").alias("max_lead_days"),
        )
    )


SHIPPING_LEAD_TIME_SQL = """
WITH s AS (
  SELECT order_id, MIN(updated_at) AS t FROM order_updates
  WHERE upper(trim(status)) = 'SHIPPED' GROUP BY order_id),
o AS (SELECT DISTINCT order_id, order_date FROM order_headers WHERE order_id IS NOT NULL AND order_date IS NOT NULL),
j AS (
  SELECT o.order_date, CAST(CAST(timezone('UTC', s.t) AS DATE) - o.order_date AS INTEGER) AS lead
  FROM o JOIN s ON o.order_id = s.order_id)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, COUNT(*) AS shipped_orders,
       AVG(lead) AS avg_lead_days, MAX(lead) AS max_lead_days
FROM j GROUP BY 1
"""

def latest_item_versions(items: DataFrame) -> DataFrame:
    """The newest row of each line id: latest load, then larger quantity, price, order and product."""
    newest = F.max(F.struct("ingested_at", "quantity", "price", "order_id", "product_id")).alias("v")
    return (
        items.where(F.col("order_item_id").isNotNull())
        .groupBy("order_item_id")
        .agg(newest)
        .select("order_item_id", "v.order_id", "v.product_id", "v.quantity", "v.price", "v.ingested_at")
    )


LATEST_ITEM_VERSIONS_SQL = """
WITH r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_item_id
                               ORDER BY ingested_at DESC, quantity DESC NULLS LAST, price DESC NULLS LAST,
                                        order_id DESC NULLS LAST, product_id DESC NULLS LAST) AS rn
  FROM order_items WHERE order_item_id IS NOT NULL)
SELECT order_item_id, order_id, product_id, quantity, price, ingested_at FROM r WHERE rn = 1
"""
