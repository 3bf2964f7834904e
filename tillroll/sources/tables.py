"""Readers for the shop's raw tables.

Every table is read with a declared schema, so a scan never infers types and
Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from tillroll.sources.files import read_csv

# Declared schemas of the raw tables, as the shop's loaders write them.
PRODUCTS_SCHEMA = "product_id string, product_name string, category string, price decimal(12,2)"
SHOPPERS_SCHEMA = "customer_id string, name string, email string, country string, signup_date date"
ORDER_HEADERS_SCHEMA = (
    "order_id string, customer_id string, order_date date, status string, ingested_at timestamp"
)
ORDER_ITEMS_SCHEMA = (
    "order_item_id string, order_id string, product_id string, quantity int, "
    "price decimal(12,2), ingested_at timestamp"
)
ORDER_UPDATES_SCHEMA = (
    "event_id bigint, order_id string, status string, updated_at timestamp, received_at timestamp"
)
LANDING_CSV_SCHEMA = "source_file string, line_no bigint, line string, received_at timestamp"

SCHEMAS = {
    "products": PRODUCTS_SCHEMA,
    "shoppers": SHOPPERS_SCHEMA,
    "order_headers": ORDER_HEADERS_SCHEMA,
    "order_items": ORDER_ITEMS_SCHEMA,
    "order_updates": ORDER_UPDATES_SCHEMA,
    "landing_csv": LANDING_CSV_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema, from ``<name>.parquet`` or else ``<name>.csv`` in ``data_dir``."""
    try:
        return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return read_csv(spark, f"{data_dir.rstrip('/')}/{name}.csv", SCHEMAS[name])


@dataclass(frozen=True)
class Shop:
    """The raw tables of one data folder. Each property is a lazy scan."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def shoppers(self) -> DataFrame:
        return self.table("shoppers")

    @property
    def headers(self) -> DataFrame:
        return self.table("order_headers")

    @property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def updates(self) -> DataFrame:
        return self.table("order_updates")

    @property
    def landing(self) -> DataFrame:
        return self.table("landing_csv")


# Columns of the order lines table, in stored order.
ITEM_COLUMNS = ["order_item_id", "order_id", "product_id", "quantity", "price", "ingested_at"]
