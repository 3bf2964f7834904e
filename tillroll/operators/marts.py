"""The order mart and the customer mart.

The order mart is the revenue of each cleaned order, joined through cleaned
shoppers. Lines are rolled up to one row per order before meeting the headers,
and shoppers to one row (with its number of copies) per customer. The orders of
one customer are dealt over several salts in the join with those counts, so the
busiest customer does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import money, round_cents
from tillroll.operators.cleaning import CLEAN_CTES
from tillroll.operators.lines import with_revenue


# Parts into which each customer's orders are dealt.
CUSTOMER_SALTS = 16


def order_mart(shoppers: DataFrame, headers: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue of each (order_id, customer_id, order_date), rounded half up to cents.

    Inputs are expected cleaned. A customer stored on two differing rows counts
    twice, as the row-level join of shoppers, orders and lines would.
    """
    per_order = with_revenue(items).groupBy("order_id").agg(F.sum("revenue").alias("order_sum"))
    orders = (
        headers.select("order_id", "customer_id", "order_date")
        .join(per_order, "order_id")
        .groupBy("order_id", "customer_id", "order_date")
        .agg(F.sum("order_sum").alias("order_sum"))
        .withColumn("salt", F.pmod(F.xxhash64("order_id"), F.lit(CUSTOMER_SALTS)).cast("int"))
    )
    copies = (
        shoppers.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(CUSTOMER_SALTS - 1))))
        # Spark sizes this side by the shoppers' file, before it grows by the salts; it must not be broadcast.
        .hint("merge")
    )
    return orders.join(copies, ["customer_id", "salt"]).select(
        "order_id",
        "customer_id",
        "order_date",
        money(round_cents(F.col("order_sum") * F.col("copies"))).alias("order_revenue"),
    )


def customer_mart(orders: DataFrame) -> DataFrame:
    """Per customer: sum of its rounded order revenues, rounded again, and its order rows."""
    return orders.groupBy("customer_id").agg(
        money(round_cents(F.sum("order_revenue")), 38).alias("total_spend"),
        F.count(F.lit(1)).alias("order_count"),
    )


def top_customers(customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest spend (nulls last), ties by id."""
    order = [F.col("total_spend").desc_nulls_last(), F.col("customer_id").asc()]
    top = customers.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id",
        "total_spend",
        "order_count",
    )


ORDER_TOTALS_SQL = f"""
WITH {CLEAN_CTES}
SELECT co.order_id, co.customer_id, co.order_date, ROUND(SUM(ci.quantity * ci.price), 2) AS order_revenue
FROM cs JOIN co ON cs.customer_id = co.customer_id JOIN ci ON co.order_id = ci.order_id
GROUP BY co.order_id, co.customer_id, co.order_date
"""

CUSTOMER_MART_SQL = f"""
WITH om AS ({ORDER_TOTALS_SQL})
SELECT customer_id, ROUND(SUM(order_revenue), 2) AS total_spend, COUNT(*) AS order_count
FROM om GROUP BY customer_id
"""

TOP_CUSTOMERS_SQL = f"""
WITH cm AS ({CUSTOMER_MART_SQL}),
r AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_spend DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
             customer_id, total_spend, order_count FROM cm)
SELECT * FROM r WHERE rank <= 10
"""
