"""Choosing the current version of a record among several loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


ORDER_VERSION_COLUMNS = ["order_id", "customer_id", "order_date", "status", "loaded_at", "source"]


def latest_order_versions(headers: DataFrame, landed_orders: DataFrame) -> DataFrame:
    """One row per order id: the most recently loaded version among the order table and landed files.

    ``landed_orders`` are the accepted records of the loaded order deliveries,
    with their ``received_at`` and ``line_no``.

    Ties on load time go to the landed record, then to the larger line number,
    then to the greatest (customer_id, order_date, status), nulls lowest.
    """
    table = headers.where(F.col("order_id").isNotNull()).select(
        "order_id",
        "customer_id",
        "order_date",
        "status",
        F.col("ingested_at").alias("loaded_at"),
        F.lit(False).alias("landed"),
        F.lit(None).cast("bigint").alias("line_no"),
    )
    landed = (
        landed_orders.where(F.col("order_id").isNotNull())
        .select(
            "order_id",
            "customer_id",
            "order_date",
            "status",
            F.col("received_at").alias("loaded_at"),
            F.lit(True).alias("landed"),
            "line_no",
        )
    )
    newest = F.max(
        F.struct("loaded_at", "landed", "line_no", "customer_id", "order_date", "status")
    ).alias("v")
    return (
        table.unionByName(landed)
        .groupBy("order_id")
        .agg(newest)
        .select(
            "order_id",
            "v.customer_id",
            "v.order_date",
            "v.status",
            "v.loaded_at",
            F.when(F.col("v.landed"), "landing").otherwise("table").alias("source"),
        )
    )
