"""Which products matter most, and how soon customers come back for a category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import money, safe_ratio
from tillroll.operators.lines import with_revenue
from tillroll.operators.prefix import in_ranges, with_running_total
from tillroll.operators.products import catalogue


def product_abc_classes(products: DataFrame, items: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each catalogue product as A, B or C by its place in the running total of revenue.

    Products rank by revenue, ties by id. A product is A while those above it
    hold less than 80% of all positive revenue, then B up to 95%, then C; without
    positive revenue it is C. The limits are compared in whole cents.
    """
    sums = with_revenue(items).groupBy("product_id").agg(F.sum("revenue").alias("revenue"))
    revenue = F.coalesce("revenue", F.lit(0))
    ranked = (
        products.select("product_id").distinct().join(sums, "product_id", "left")
        .select("product_id", money(revenue).alias("revenue"), money(F.greatest(revenue, F.lit(0))).alias("gain"))
    )
    order = [F.desc("revenue"), F.asc("product_id")]
    ranged = in_ranges(ranked, *order, partitions=partitions)
    total = F.lit(ranged.agg(F.sum("gain")).first()[0]).cast("decimal(38,2)")
    above = F.col("upto") - F.col("gain")
    name = F.when((F.col("gain") > 0) & (5 * above < 4 * total), "A").when((F.col("gain") > 0) & (20 * above < 19 * total), "B")
    return with_running_total(ranged, order, "gain", "upto").select(
        "product_id", "revenue", safe_ratio("upto", total).alias("cumulative_share"), name.otherwise("C").alias("class")
    )


PRODUCT_ABC_CLASSES_SQL = """
WITH r AS (
  SELECT p.product_id, CAST(coalesce(sum(i.quantity * i.price), 0) AS DECIMAL(33, 2)) AS revenue
  FROM (SELECT DISTINCT product_id FROM products) p LEFT JOIN order_items i ON p.product_id = i.product_id
  GROUP BY p.product_id),
t AS (
  SELECT *, greatest(revenue, 0) AS gain, sum(greatest(revenue, 0)) OVER () AS total,
         sum(greatest(revenue, 0)) OVER (ORDER BY revenue DESC, product_id) AS upto
  FROM r)
SELECT product_id, revenue, CASE WHEN total > 0 THEN CAST(upto AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
       CASE WHEN gain > 0 AND 5 * (upto - gain) < 4 * total THEN 'A'
            WHEN gain > 0 AND 20 * (upto - gain) < 19 * total THEN 'B' ELSE 'C' END AS class
FROM t
"""


def repeat_order_intervals(products: DataFrame, headers: DataFrame, items: DataFrame) -> DataFrame:
    """Per category: customers who bought again, their intervals, and the median days from one purchase day to the next.

    Case and edge spaces of categories don't matter. Each length of an interval
    is counted, so the median is exact and comes from a small table.
    """
    listed = products.select("product_id", F.lower(F.trim("category")).alias("category")).where("category IS NOT NULL")
    bought = items.join(catalogue(listed.distinct(), "category"), "product_id").select("order_id", "category").distinct()
    placed = headers.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    placed = placed.select("order_id", "customer_id", "order_date").distinct()
    days = bought.join(placed, "order_id").select("category", "customer_id", "order_date").distinct()
    # A customer has one row per day and category at most, so the window stays small.
    before = F.lag("order_date").over(Window.partitionBy("category", "customer_id").orderBy("order_date"))
    gaps = days.withColumn("gap", F.datediff("order_date", before)).where("gap IS NOT NULL")
    per_customer = gaps.groupBy("category", "customer_id", "gap").agg(F.count(F.lit(1)).alias("n"))
    customers = per_customer.select("category", "customer_id").distinct().groupBy("category")
    customers = customers.agg(F.count(F.lit(1)).alias("customers"))

    lengths = per_customer.groupBy("category", "gap").agg(F.sum("n").alias("n"))
    category = Window.partitionBy("category")
    upto = F.sum("n").over(category.orderBy("gap"))
    placed_gaps = lengths.select("category", "gap", upto.alias("upto"), F.sum("n").over(category).alias("intervals"))
    # The two middle places, which are the same one if the number is odd.
    middle = [F.min(F.when(2 * F.col("upto") >= F.col("intervals") + k, F.col("gap"))) for k in (0, 1)]
    medians = placed_gaps.groupBy("category", "intervals").agg(((middle[0] + middle[1]) / 2).alias("median_days"))
    return medians.join(customers, "category").select("category", "customers", "intervals", "median_days")


REPEAT_ORDER_INTERVALS_SQL = """
WITH days AS (
  SELECT DISTINCT lower(trim(p.category, ' ')) AS category, h.customer_id, h.order_date
  FROM order_items i JOIN order_headers h ON i.order_id = h.order_id JOIN products p ON i.product_id = p.product_id
  WHERE p.category IS NOT NULL AND h.customer_id IS NOT NULL AND h.order_date IS NOT NULL),
gaps AS (
  SELECT *, order_date - lag(order_date) OVER (PARTITION BY category, customer_id ORDER BY order_date) AS gap FROM days)
SELECT category, COUNT(DISTINCT customer_id) AS customers, COUNT(*) AS intervals,
       CAST(median(gap) AS DOUBLE) AS median_days
FROM gaps WHERE gap IS NOT NULL GROUP BY category
"""
