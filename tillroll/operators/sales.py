"""One wide row per sale, for analysts who don't want to join tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import line_revenue
from tillroll.operators.products import catalogue

# Parts into which each customer's orders are dealt for the join with their account.
CUSTOMER_SALTS = 16

SALES_COLUMNS = [
    "order_item_id",
    "order_id",
    "order_date",
    "status",
    "customer_id",
    "name",
    "country",
    "signup_date",
    "product_id",
    "product_name",
    "category",
    "list_price",
    "quantity",
    "price",
    "revenue",
]


def sales_table(shoppers: DataFrame, products: DataFrame, headers: DataFrame, items: DataFrame) -> DataFrame:
    """Every combination of an account, its order, the order's line and the line's product.

    Rows that share a key multiply. The orders of one customer are spread over
    several tasks, and the catalogue is sent to the lines, so neither a busy
    customer nor a best seller ends up in one task.
    """
    salts = F.sequence(F.lit(0).cast("long"), F.lit(CUSTOMER_SALTS - 1).cast("long"))
    accounts = shoppers.select("customer_id", "name", "country", "signup_date").withColumn("salt", F.explode(salts))
    orders = headers.select("order_id", "customer_id", "order_date", "status")
    orders = orders.withColumn("salt", F.pmod(F.xxhash64("order_id"), F.lit(CUSTOMER_SALTS)))
    # Spark sizes the accounts by their file, before they grow by the salts; they must not be broadcast.
    placed = orders.join(accounts.hint("merge"), ["customer_id", "salt"])
    lines = items.select("order_item_id", "order_id", "product_id", "quantity", "price", line_revenue().alias("revenue"))
    listed = products.withColumnRenamed("price", "list_price")
    sold = lines.join(catalogue(listed, "product_name", "category", "list_price"), "product_id")
    return sold.join(placed, "order_id").select(*SALES_COLUMNS)


SALES_TABLE_SQL = """
WITH s AS (SELECT DISTINCT * FROM shoppers WHERE customer_id IS NOT NULL),
h AS (SELECT DISTINCT * FROM order_headers WHERE order_id IS NOT NULL AND customer_id IS NOT NULL),
i AS (SELECT DISTINCT * FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
SELECT i.order_item_id, h.order_id, h.order_date, h.status, s.customer_id, s.name, s.country, s.signup_date,
       p.product_id, p.product_name, p.category, p.price AS list_price, i.quantity, i.price,
       i.quantity * i.price AS revenue
FROM s JOIN h ON s.customer_id = h.customer_id JOIN i ON h.order_id = i.order_id
JOIN products p ON i.product_id = p.product_id
"""
