"""Order lines: the joins every report starts from.

``order_lines`` attaches the order header to each line. The join is an inner
equi-join on ``order_id`` (null ids never match), so repeated rows on either
side multiply, exactly as the raw data implies. ``order_id`` is not skewed in
practice (orders hold a handful of lines), so the join is a plain shuffle join
that adaptive execution may turn into a broadcast when one side is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import line_revenue

LINE_COLUMNS = [
    "order_id",
    "customer_id",
    "order_date",
    "status",
    "order_item_id",
    "product_id",
    "quantity",
    "price",
    "ingested_at",
    "revenue",
]


def with_revenue(items: DataFrame, name: str = "revenue") -> DataFrame:
    """Add quantity x unit price as ``name`` (decimal(23,2), null if either is null)."""
    return items.withColumn(name, line_revenue())


def order_lines(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Every (line, header) pair with equal ``order_id``, with the line's revenue.

    ``ingested_at`` is the line's load time; the header's is dropped.
    """
    h = headers.select("order_id", "customer_id", "order_date", "status")
    i = items.select(
        "order_item_id", "order_id", "product_id", "quantity", "price", "ingested_at"
    )
    return with_revenue(i.join(h, "order_id", "inner")).select(*LINE_COLUMNS)


def customer_lines(shoppers: DataFrame, headers: DataFrame, items: DataFrame) -> DataFrame:
    """Shoppers joined to their orders, then to the order lines (both inner)."""
    s = shoppers.select("customer_id", "name", "email", "country", "signup_date")
    return order_lines(headers, items).join(s, "customer_id", "inner")


def product_sales(products: DataFrame, items: DataFrame) -> DataFrame:
    """Lines joined to the catalogue on ``product_id``; orders are not read.

    The catalogue price is renamed ``list_price`` so it cannot be confused with
    the unit price charged on the line.
    """
    p = products.select(
        "product_id", "product_name", "category", F.col("price").alias("list_price")
    )
    return with_revenue(items).join(p, "product_id", "inner")


ORDER_LINES_SQL = """
SELECT h.order_id, h.customer_id, h.order_date, h.status, i.order_item_id, i.product_id, i.quantity, i.price,
       i.ingested_at, i.quantity * i.price AS revenue
FROM order_items i JOIN order_headers h ON i.order_id = h.order_id
"""

CUSTOMER_LINES_SQL = f"""
WITH l AS ({ORDER_LINES_SQL})
SELECT l.customer_id, l.order_id, l.order_date, l.status, l.order_item_id, l.product_id, l.quantity, l.price,
       l.ingested_at, l.revenue, s.name, s.email, s.country, s.signup_date
FROM l JOIN shoppers s ON l.customer_id = s.customer_id
"""

PRODUCT_SALES_SQL = """
SELECT i.product_id, i.order_item_id, i.order_id, i.quantity, i.price, i.ingested_at, i.quantity * i.price AS revenue,
       p.product_name, p.category, p.price AS list_price
FROM order_items i JOIN products p ON i.product_id = p.product_id
"""
