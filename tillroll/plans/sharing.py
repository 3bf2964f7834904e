"""Copies of the shop's data for others: orders as documents, and tables without personal data."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import line_revenue, money
from tillroll.operators.updates import latest_item_versions
from tillroll.session import output_dir
from tillroll.sources.files import write_parquet
from tillroll.sources.tables import Shop

DOCUMENT_SCHEMA = """order_id string, customer_id string, order_date date, status string, total decimal(33,2),
lines array<struct<order_item_id:string,product_id:string,quantity:int,price:decimal(12,2)>>,
changes array<struct<event_id:bigint,status:string,updated_at:timestamp>>"""

JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def order_document_rows(headers: DataFrame, items: DataFrame, updates: DataFrame) -> DataFrame:
    """Each order's newest header with its current lines and all its status events, both sorted."""
    newest = F.max(F.struct("ingested_at", "customer_id", "order_date", "status")).alias("row")
    orders = headers.where("order_id IS NOT NULL").groupBy("order_id").agg(newest)
    line = F.struct("order_item_id", "product_id", "quantity", "price")
    lines = latest_item_versions(items).where("order_id IS NOT NULL").groupBy("order_id").agg(
        money(F.sum(line_revenue())).alias("total"), F.sort_array(F.collect_list(line)).alias("lines")
    )
    event = F.struct("updated_at", "event_id", "status")
    events = updates.dropDuplicates(["event_id"]).groupBy("order_id").agg(F.sort_array(F.collect_list(event)).alias("events"))
    changes = F.transform("events", lambda e: F.struct(e.event_id, e.status, e.updated_at))
    whole = orders.join(lines, "order_id", "left").join(events, "order_id", "left").select(
        "order_id",
        "row.customer_id",
        "row.order_date",
        "row.status",
        "total",
        F.coalesce("lines", F.array()).alias("lines"),
        F.coalesce(changes, F.array()).alias("changes"),
    )
    return whole.to(headers.sparkSession.createDataFrame([], DOCUMENT_SCHEMA).schema)


def order_documents(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write every order as one JSON document per line, replacing an earlier export, and return the documents as read back."""
    out = out or output_dir(spark, "order_documents", data_dir)
    shop = Shop(spark, data_dir)
    documents = order_document_rows(shop.headers, shop.items, shop.updates)
    documents.write.mode("overwrite").options(**JSON_OPTIONS).json(out)
    return spark.read.schema(DOCUMENT_SCHEMA).options(**JSON_OPTIONS).json(out)


def keyed_hash(column: str, secret: bytes) -> Column:
    """HMAC-SHA256 of a text column as hexadecimal text; null stays null.

    Without the secret nobody can compute the value of a known text.
    """
    block = (secret if len(secret) <= 64 else hashlib.sha256(secret).digest()).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in block)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(column, "UTF-8")), 256))), 256)


def shareable_shop_copy(
    spark: SparkSession, data_dir: str, out: str | None = None, secret: bytes | None = None
) -> DataFrame:
    """Write all four shop tables without names, e-mail addresses and customer ids; return the copy of the orders.

    ``customer_key`` stands for the customer id, so joins and figures stay the
    same. The same ``secret`` gives the same keys in later copies; without one, a
    new one is drawn and forgotten.
    """
    out, secret = out or output_dir(spark, "shareable_shop_copy", data_dir), secret or secrets.token_bytes(32)
    shop, key = Shop(spark, data_dir), keyed_hash("customer_id", secret).alias("customer_key")
    copies = {
        "shoppers": shop.shoppers.select(key, "country", "signup_date"),
        "products": shop.products,
        "order_headers": shop.headers.select("order_id", key, "order_date", "status", "ingested_at"),
        "order_items": shop.items,
    }
    for name, rows in copies.items():
        write_parquet(rows, f"{out}/{name}.parquet")
    return spark.read.parquet(f"{out}/order_headers.parquet")
