"""Incremental maintenance of stored tables.

The marts are keyed tables (``plans.keyed``). A later load is applied by
recomputing only the keys it touches, from the whole (cleaned) inputs restricted
to those keys, and by adding the result as a new part. Recomputing from the
inputs, not adding deltas, makes a repeated run leave the same rows.

Order lines are stored by order day, and a later load rewrites the days it
touches. These writes are preceded by a rebalance on the day: adaptive execution
then writes each day from few tasks (splitting a large one) instead of having
every task write a small file into every day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleaning import clean_shop
from tillroll.operators.lines import order_lines
from tillroll.operators.marts import customer_mart, order_mart
from tillroll.plans import keyed
from tillroll.session import output_dir, shared_dir
from tillroll.sources.tables import Shop

MART_CUTOFF = "2025-07-01 00:00:00"
LATE_CUTOFF = "2025-12-01 00:00:00"


def _utc(ts: str) -> Column:
    return F.lit(dt.datetime.fromisoformat(ts).replace(tzinfo=dt.timezone.utc))


def first_orders(spark: SparkSession, data_dir: str, base: str, cutoff: str = MART_CUTOFF) -> None:
    """Build the order mart from order and line rows loaded before ``cutoff``."""
    shop = Shop(spark, data_dir)
    before = F.col("ingested_at") < _utc(cutoff)
    orders = order_mart(*clean_shop(shop.shoppers, shop.headers.where(before), shop.items.where(before)))
    keyed.write_all(spark, f"{base}/order_mart", orders)


def first_customers(spark: SparkSession, base: str) -> None:
    """Build the customer mart from the stored order mart."""
    keyed.write_all(spark, f"{base}/customer_mart", customer_mart(read_orders(spark, base)))


def changed_orders(spark: SparkSession, data_dir: str, since: str = MART_CUTOFF) -> DataFrame:
    """Ids of the orders with a header or a line loaded at or after ``since``."""
    shop = Shop(spark, data_dir)
    late = (F.col("ingested_at") >= _utc(since)) & F.col("order_id").isNotNull()
    return shop.headers.where(late).select("order_id").union(shop.items.where(late).select("order_id")).distinct()


def apply_to_orders(spark: SparkSession, data_dir: str, base: str, since: str = MART_CUTOFF) -> None:
    """Recompute and store the orders that rows loaded at or after ``since`` touch."""
    shop, changed = Shop(spark, data_dir), changed_orders(spark, data_dir, since)
    headers = shop.headers.join(changed, "order_id", "left_semi")
    items = shop.items.join(changed, "order_id", "left_semi")
    fresh = order_mart(*clean_shop(shop.shoppers, headers, items))
    keyed.write_changes(spark, f"{base}/order_mart", fresh, ["order_id"], changed)


def apply_to_both(spark: SparkSession, data_dir: str, base: str, since: str = MART_CUTOFF) -> None:
    """``apply_to_orders``, then recompute the customers who have, or had, one of those orders."""
    changed = changed_orders(spark, data_dir, since)
    # Stored parts are never replaced, so this still reads the former orders after the update.
    former = read_orders(spark, base)
    apply_to_orders(spark, data_dir, base, since)
    orders = read_orders(spark, base)
    touched = (
        former.union(orders).join(changed, "order_id", "left_semi").select("customer_id").distinct()
    ).checkpoint()
    # A first large load can touch most customers, too many to broadcast.
    fresh = customer_mart(orders.join(touched.hint("merge"), "customer_id", "left_semi"))
    keyed.write_changes(spark, f"{base}/customer_mart", fresh, ["customer_id"], touched)


def read_orders(spark: SparkSession, base: str) -> DataFrame:
    orders = keyed.read_current(spark, f"{base}/order_mart", ["order_id"])
    return orders.select("order_id", "customer_id", "order_date", "order_revenue")


def read_customers(spark: SparkSession, base: str) -> DataFrame:
    customers = keyed.read_current(spark, f"{base}/customer_mart", ["customer_id"])
    return customers.select("customer_id", "total_spend", "order_count")


def incremental_order_mart(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """The order mart after a first load before the cutoff and a merge of the later rows."""
    base = base or output_dir(spark, "incremental_order_mart", data_dir)
    first_orders(spark, data_dir, base)
    apply_to_orders(spark, data_dir, base)
    return read_orders(spark, base)


def incremental_customer_mart(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """The customer mart kept current from the order mart's changed customers."""
    base = base or output_dir(spark, "incremental_customer_mart", data_dir)
    shared_dir(spark)
    first_orders(spark, data_dir, base)
    first_customers(spark, base)
    apply_to_both(spark, data_dir, base)
    return read_customers(spark, base)


LINE_STORE_COLUMNS = [
    "order_id", "customer_id", "order_date", "status", "order_item_id",
    "product_id", "quantity", "price", "ingested_at", "revenue",
]


def _store_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return order_lines(shop.headers, shop.items).select(*LINE_STORE_COLUMNS)


def store_lines_before(spark: SparkSession, data_dir: str, path: str, cutoff: str = LATE_CUTOFF) -> None:
    """First run: store the lines whose item loaded before ``cutoff``, one partition per order day."""
    lines = _store_lines(spark, data_dir)
    (
        lines.where(F.col("ingested_at") < _utc(cutoff))
        .hint("rebalance", "order_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("order_date")
        .parquet(path)
    )


def rewrite_touched_days(spark: SparkSession, data_dir: str, path: str, since: str = LATE_CUTOFF) -> None:
    """Second run: rebuild only the order days that lines loaded at or after ``since`` fall on.

    Each touched day is rebuilt from all of its lines, so running this twice
    gives the same stored copy.
    """
    lines = _store_lines(spark, data_dir)
    days = lines.where(F.col("ingested_at") >= _utc(since)).select("order_date").distinct()
    touched = lines.join(days, lines["order_date"].eqNullSafe(days["order_date"]), "left_semi")
    (
        touched.hint("rebalance", "order_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("order_date")
        .parquet(path)
    )


def rewrite_late_partitions(
    spark: SparkSession, data_dir: str, base: str | None = None, cutoff: str = LATE_CUTOFF
) -> DataFrame:
    """Store lines by order day, rewrite the days late lines touch, and report every stored day."""
    base = base or output_dir(spark, "rewrite_late_partitions", data_dir)
    path = f"{base}/lines"
    store_lines_before(spark, data_dir, path, cutoff)
    rewrite_touched_days(spark, data_dir, path, cutoff)
    stored = spark.read.parquet(path)
    return stored.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("revenue").cast("decimal(33,2)").alias("revenue"),
        F.max(F.col("ingested_at") >= _utc(cutoff)).alias("rewritten"),
    )
