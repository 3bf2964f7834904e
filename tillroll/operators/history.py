"""What status an order had when: periods of equal status, and the status at the load of each line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.prefix import in_ranges, with_latest, with_neighbour
from tillroll.operators.updates import applied_events
from tillroll.sources.tables import ITEM_COLUMNS


def order_status_history(updates: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per order its statuses as periods without gaps; the last one is open.

    A period starts at the order's first event and wherever the status changes,
    ignoring case and edge spaces. Of events at the same moment the one with the
    largest id counts.
    """
    status = F.upper(F.trim("status"))
    events = (
        applied_events(updates)
        .groupBy("order_id", "updated_at")
        .agg(F.max_by(status, "event_id").alias("status"))
        .withColumnRenamed("updated_at", "valid_from")
    )
    ranged = in_ranges(events, "order_id", "valid_from", partitions=partitions)
    changed = F.col("before").isNull() | (F.col("before") != F.col("status"))
    starts = with_neighbour(ranged, "order_id", "valid_from", "status", "before").where(changed)
    periods = with_neighbour(starts, "order_id", "valid_from", "valid_from", "valid_to", following=True)
    return periods.select("order_id", "status", "valid_from", "valid_to")


ORDER_STATUS_HISTORY_SQL = """
WITH ev AS (SELECT DISTINCT event_id, order_id, upper(trim(status, ' ')) AS status, updated_at
            FROM order_updates WHERE status IS NOT NULL),
one AS (SELECT order_id, updated_at, arg_max(status, event_id) AS status FROM ev GROUP BY order_id, updated_at),
starts AS (
  SELECT * FROM one
  QUALIFY lag(status) OVER (PARTITION BY order_id ORDER BY updated_at) IS DISTINCT FROM status)
SELECT order_id, status, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) AS valid_to
FROM starts
"""


def line_status_at_load(items: DataFrame, updates: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each line with the latest status event of its order that was not after the line's load.

    ``status`` and ``status_at`` are null where there is none. Lines and events
    are sorted together by order and time, so each line finds its event next to
    it. Of events at the same moment the one with the largest id counts.
    """
    event = F.struct("updated_at", "event_id", "status")
    events = applied_events(updates).select("order_id", F.col("updated_at").alias("at"), event.alias("event"))
    # At the same moment events come before lines.
    lines = items.where("order_id IS NOT NULL").withColumns({"at": F.col("ingested_at"), "line": F.lit(1)})
    both = lines.unionByName(events.withColumn("line", F.lit(0)), allowMissingColumns=True)
    ranged = in_ranges(both, "order_id", "at", "line", partitions=partitions)
    found = with_latest(ranged, "order_id", ["at", "line"], "event", "latest").where("line = 1")
    found = found.select(*ITEM_COLUMNS, "latest.status", F.col("latest.updated_at").alias("status_at"))
    return found.unionByName(items.where("order_id IS NULL").select(*ITEM_COLUMNS), allowMissingColumns=True)


LINE_STATUS_AT_LOAD_SQL = """
WITH ev AS (SELECT DISTINCT event_id, order_id, status, updated_at FROM order_updates WHERE status IS NOT NULL),
one AS (SELECT order_id, updated_at, arg_max(status, event_id) AS status FROM ev GROUP BY order_id, updated_at)
SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.price, i.ingested_at,
       one.status, one.updated_at AS status_at
FROM order_items i ASOF LEFT JOIN one ON i.order_id = one.order_id AND i.ingested_at >= one.updated_at
"""
