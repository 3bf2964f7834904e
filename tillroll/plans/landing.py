"""Landing jobs: typed loads of the raw CSV feeds, their quarantine and the file audit.

The loads write the rejected lines of the same run to a quarantine table, so a
bad record is never silently dropped and can be replayed after a fix.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.reconciliation import differences
from tillroll.operators.upserts import latest_order_versions
from tillroll.plans.keyed import merge_newest
from tillroll.session import output_dir, shared_dir
from tillroll.sources import landing as ld
from tillroll.sources.files import write_parquet
from tillroll.sources.tables import Shop


def _load_feed(spark: SparkSession, data_dir: str, feed: str, out: str | None) -> DataFrame:
    out = out or output_dir(spark, f"parse_landing_{feed}", data_dir)
    shared_dir(spark)
    parsed = ld.loaded_deliveries(Shop(spark, data_dir).landing, feed)
    write_parquet(
        parsed.where(F.col("reason").isNotNull()).select(
            "source_file", "line_no", F.lit(feed).alias("feed"), "reason", "line"
        ),
        f"{out}/quarantine",
    )
    write_parquet(
        parsed.where(F.col("reason").isNull()).select("source_file", "line_no", *[n for n, _ in ld.FEEDS[feed]]),
        f"{out}/accepted",
    )
    return spark.read.parquet(f"{out}/accepted")


def parse_landing_orders(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return _load_feed(spark, data_dir, "orders", out)


def parse_landing_order_items(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return _load_feed(spark, data_dir, "order_items", out)


def parse_landing_customers(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return _load_feed(spark, data_dir, "customers", out)


def landing_quarantine(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write every rejected landing record of the loaded deliveries as a table and return it."""
    out = out or output_dir(spark, "landing_quarantine", data_dir)
    shared_dir(spark)
    landing = Shop(spark, data_dir).landing
    parts = [
        ld.loaded_deliveries(landing, feed)
        .where(F.col("reason").isNotNull())
        .select("source_file", "line_no", F.lit(feed).alias("feed"), "reason", "line")
        for feed in ld.FEEDS
    ]
    write_parquet(reduce(DataFrame.unionByName, parts), out)
    return spark.read.parquet(out)


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ld.landing_file_audit(Shop(spark, data_dir).landing)


def upsert_landing_orders(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Merge landed orders into the order table, newest load of each order winning."""
    base = base or output_dir(spark, "upsert_landing_orders", data_dir)
    shared_dir(spark)
    shop = Shop(spark, data_dir)
    parsed = ld.loaded_deliveries(shop.landing, "orders")
    quarantine = parsed.where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", F.lit("orders").alias("feed"), "reason", "line"
    )
    write_parquet(quarantine, f"{base}/quarantine")
    current = latest_order_versions(shop.headers, parsed.where(F.col("reason").isNull()))
    return merge_newest(spark, f"{base}/orders", current, ["order_id"], ["loaded_at"])


def reconcile_landing_records(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write, and return, every difference between the landed records and the shop's tables."""
    out = out or output_dir(spark, "reconcile_landing_records", data_dir)
    shared_dir(spark)
    shop = Shop(spark, data_dir)
    tables = {"customers": shop.shoppers, "orders": shop.headers, "order_items": shop.items}
    found = [
        differences(ld.loaded_deliveries(shop.landing, feed).where("reason IS NULL"), tables[feed], feed)
        for feed in ld.FEEDS
    ]
    write_parquet(reduce(DataFrame.unionByName, found), out)
    return spark.read.parquet(out)
