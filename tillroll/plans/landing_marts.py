"""From landed CSV files to the marts, as one unit.

Each run takes the files that no earlier run has loaded, keeps their rejected
records apart, merges the others and the shop's own tables into the stored
tables, and builds both marts from these. Everything, the register of loaded
files included, is written as a new version and published at once. So a run that
stops leaves the earlier state, and loading the same files again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import all_not_null
from tillroll.operators.cleaning import CLEAN_KEYS
from tillroll.operators.marts import customer_mart, order_mart
from tillroll.plans import publish
from tillroll.session import output_dir, shared_dir
from tillroll.sources.landing import loaded_deliveries
from tillroll.sources.tables import ITEM_COLUMNS, Shop

# Per stored table its key, and the columns whose greatest values in this order mark the
# version of a key that stays. The feeds with the same names bring new versions.
VERSIONS = {
    "customers": ("customer_id", ["loaded_at", "line_no", "name", "email", "country", "signup_date"]),
    "orders": ("order_id", ["loaded_at", "landed", "line_no", "customer_id", "order_date", "status"]),
    "order_items": ("order_item_id", ["ingested_at", "quantity", "price", "order_id", "product_id"]),
}
REQUIRED = {
    "customers": CLEAN_KEYS["shoppers"],
    "orders": CLEAN_KEYS["order_headers"],
    "order_items": CLEAN_KEYS["order_items"],
}
TABLES = [*VERSIONS, "quarantine", "loaded_files", "order_mart", "customer_mart"]


def newest_versions(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``, that with the greatest ``order``; of rows without a key one of each kind."""
    columns = [key, *order]
    keyed = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*order)).alias("newest"))
    return keyed.select(key, "newest.*").unionByName(rows.where(F.col(key).isNull()).select(*columns).distinct())


def _shop_rows(shop: Shop) -> dict[str, DataFrame]:
    """The shop's own tables with the columns of the stored ones."""
    none, time = F.lit(None).cast("long"), F.lit(None).cast("timestamp")
    return {
        "customers": shop.shoppers.withColumns({"loaded_at": time, "line_no": none}),
        "orders": shop.headers.withColumnRenamed("ingested_at", "loaded_at").withColumns(
            {"landed": F.lit(False), "line_no": none}
        ),
        "order_items": shop.items.select(*ITEM_COLUMNS),
    }


def landing_to_marts(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Load new landing files, merge them into the stored tables, rebuild both marts and return that of customers."""
    base = base or output_dir(spark, "landing_to_marts", data_dir)
    shared_dir(spark)
    shop, version, stored = Shop(spark, data_dir), publish.new_version(), publish.current_version(spark, base)

    def earlier(table: str) -> list[DataFrame]:
        return [] if stored is None else [spark.read.parquet(publish.version_path(base, table, stored))]

    def write(table: str, rows: DataFrame) -> DataFrame:
        return spark.read.schema(rows.schema).parquet(publish.write_version(rows, base, table, version))

    def together(table: str, rows: DataFrame) -> DataFrame:
        for more in earlier(table):
            rows = rows.unionByName(more)
        return rows

    landing = shop.landing
    for loaded in earlier("loaded_files"):
        landing = landing.join(loaded.select("source_file"), "source_file", "left_anti")
    write("loaded_files", together("loaded_files", landing.select("source_file").distinct()))

    own, rejected, tables = _shop_rows(shop), None, {}
    for feed, (key, order) in VERSIONS.items():
        records = loaded_deliveries(landing, feed)
        bad = records.where("reason IS NOT NULL").select("source_file", "line_no", F.lit(feed).alias("feed"), "reason", "line")
        rejected = bad if rejected is None else rejected.unionByName(bad)
        accepted = records.where("reason IS NULL").withColumns(
            {"loaded_at": F.col("received_at"), "ingested_at": F.col("received_at"), "landed": F.lit(True)}
        )
        rows = own[feed].select(key, *order).unionByName(accepted.select(key, *order))
        rows = together(feed, rows.where(all_not_null(*REQUIRED[feed])))
        tables[feed] = write(feed, newest_versions(rows, key, order))
    write("quarantine", together("quarantine", rejected))

    orders = write("order_mart", order_mart(tables["customers"], tables["orders"], tables["order_items"]))
    write("customer_mart", customer_mart(orders))
    publish.mark_published(spark, base, version, TABLES)
    return publish.read_published(spark, base, "customer_mart")


# Over the shop's tables and the accepted records of each feed, with the time of their delivery.
LANDING_TO_MARTS_SQL = """
WITH o AS (
  SELECT order_id, customer_id, order_date, status, ingested_at AS loaded, false AS landed, NULL AS line_no FROM order_headers
  UNION ALL SELECT order_id, customer_id, order_date, status, received_at, true, line_no FROM landed_orders),
orders AS (
  SELECT * FROM o WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY loaded DESC, landed DESC, line_no DESC NULLS LAST,
    customer_id DESC, order_date DESC NULLS LAST, status DESC NULLS LAST) = 1),
i AS (
  SELECT order_item_id, order_id, product_id, quantity, price, ingested_at AS loaded FROM order_items
  UNION ALL SELECT order_item_id, order_id, product_id, quantity, price, received_at FROM landed_order_items),
whole AS (SELECT * FROM i WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
lines AS (
  SELECT * FROM (SELECT * FROM whole WHERE order_item_id IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY order_item_id ORDER BY loaded DESC, quantity DESC NULLS LAST,
      price DESC NULLS LAST, order_id DESC, product_id DESC) = 1)
  UNION ALL SELECT DISTINCT * FROM whole WHERE order_item_id IS NULL),
known AS (SELECT customer_id FROM shoppers UNION SELECT customer_id FROM landed_customers),
mart AS (
  SELECT orders.order_id, any_value(customer_id) AS customer_id, round(SUM(quantity * price), 2) AS revenue
  FROM orders JOIN lines ON orders.order_id = lines.order_id
  WHERE customer_id IN (SELECT customer_id FROM known WHERE customer_id IS NOT NULL) GROUP BY orders.order_id)
SELECT customer_id, SUM(revenue) AS total_spend, COUNT(*) AS order_count FROM mart GROUP BY customer_id
"""
