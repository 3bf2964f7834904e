"""Jobs over the status change feed and line redeliveries that maintain stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import history
from tillroll.operators import updates as u
from tillroll.plans.keyed import merge_newest
from tillroll.session import output_dir
from tillroll.sources.files import write_parquet
from tillroll.sources.tables import Shop


def apply_order_updates(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Merge each order's current status into the stored order-state table and return it.

    A status from an event outranks one from a header (their sources sort in that order).
    """
    base = base or output_dir(spark, "apply_order_updates", data_dir)
    shop = Shop(spark, data_dir)
    state = u.current_order_status(shop.headers, shop.updates)
    return merge_newest(spark, f"{base}/order_state", state, ["order_id"], ["source", "status_at"])


def latest_item_versions(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Upsert the newest version of each line into the stored line table and return it."""
    base = base or output_dir(spark, "latest_item_versions", data_dir)
    newest = u.latest_item_versions(Shop(spark, data_dir).items)
    return merge_newest(spark, f"{base}/order_lines", newest, ["order_item_id"], ["ingested_at"])


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return u.status_transition_counts(Shop(spark, data_dir).updates)


def shipping_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return u.shipping_lead_time(shop.headers, shop.updates)


def order_status_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write each order's statuses as periods and return them; the status at a past moment is one range filter away."""
    out = out or output_dir(spark, "order_status_history", data_dir)
    write_parquet(history.order_status_history(Shop(spark, data_dir).updates), out)
    return spark.read.parquet(out)
