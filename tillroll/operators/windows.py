"""Customer history windows: recency rank and running spend of every line.

A plain ``Window.partitionBy("customer_id")`` would sort all lines of one
customer in one task, and one account can hold a large share of all lines.
The values are therefore computed as distributed prefix sums:

1. the lines are range-partitioned on the full sort key (customer, then date,
   order, line and revenue), which splits even the largest customer over many
   partitions, and each line keeps the id of its partition; the result is
   checkpointed so that the partition ids cannot change on recomputation;
2. per (partition, customer) the lines, revenue and priced lines are summed,
   a table of about one row per customer plus one per partition, and a window
   over it gives each (partition, customer) the totals of the customer's
   earlier partitions;
3. a window partitioned by (partition, customer), never larger than one range
   partition, numbers and sums the lines, and the offsets are added.

The ascending order used (date and revenue nulls first) is total on the
output columns, and the rank's order is its exact reverse, so rank = lines of
the customer minus ascending position plus one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import money
from tillroll.operators.dims import join_null_safe
from tillroll.session import shared_dir

# The running-spend order of a customer's lines, all ascending with nulls first.
SORT_KEYS = ["customer_id", "order_date", "order_id", "order_item_id", "revenue"]


def _ascending(keys: list[str]) -> list:
    return [F.col(k).asc_nulls_first() for k in keys]


def customer_window_report(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every line with its recency rank in the customer and the customer's running spend."""
    spark = lines.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        lines.select("customer_id", "order_id", "order_item_id", "order_date", "revenue")
        .repartitionByRange(n, *_ascending(SORT_KEYS))
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    per_part = ranged.groupBy("part", "customer_id").agg(
        F.count(F.lit(1)).alias("part_lines"),
        F.sum("revenue").alias("part_spend"),
        F.count("revenue").alias("part_priced"),
    )
    by_customer = Window.partitionBy("customer_id")
    earlier = by_customer.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "part",
        "customer_id",
        F.coalesce(F.sum("part_lines").over(earlier), F.lit(0)).alias("lines_before"),
        F.sum("part_spend").over(earlier).alias("spend_before"),
        F.coalesce(F.sum("part_priced").over(earlier), F.lit(0)).alias("priced_before"),
        F.sum("part_lines").over(by_customer).alias("customer_lines"),
    )
    within = Window.partitionBy("part", "customer_id").orderBy(*_ascending(SORT_KEYS[1:]))
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select(
        "*",
        F.row_number().over(within).alias("pos"),
        F.sum("revenue").over(upto).alias("spend_upto"),
        F.count("revenue").over(upto).alias("priced_upto"),
    )
    ranked = join_null_safe(local, offsets, ["part", "customer_id"])
    position = F.col("lines_before") + F.col("pos")
    priced = F.col("priced_before") + F.col("priced_upto")
    spend = F.coalesce(F.col("spend_before"), F.lit(0)) + F.coalesce(F.col("spend_upto"), F.lit(0))
    return ranked.select(
        "customer_id",
        "order_id",
        "order_item_id",
        "order_date",
        "revenue",
        (F.col("customer_lines") - position + 1).cast("int").alias("order_rank"),
        F.when(priced > 0, money(spend)).alias("running_spend"),
    )


CUSTOMER_WINDOW_REPORT_SQL = """
WITH lines AS (
  SELECT h.customer_id, h.order_id, i.order_item_id, h.order_date, i.quantity * i.price AS revenue
  FROM order_items i JOIN order_headers h ON i.order_id = h.order_id)
SELECT customer_id, order_id, order_item_id, order_date, revenue,
       CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date DESC NULLS LAST, order_id DESC NULLS LAST,
                               order_item_id DESC NULLS LAST, revenue DESC NULLS LAST) AS INTEGER) AS order_rank,
       SUM(revenue) OVER (PARTITION BY customer_id ORDER BY order_date ASC NULLS FIRST, order_id ASC NULLS FIRST,
                          order_item_id ASC NULLS FIRST, revenue ASC NULLS FIRST
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_spend
FROM lines
"""


def order_recency_rank(lines: DataFrame) -> DataFrame:
    """Each line numbered 1..n within its customer, newest first."""
    return customer_window_report(lines).select(
        "customer_id", "order_id", "order_item_id", "order_date", "order_rank"
    )


def running_spend(lines: DataFrame) -> DataFrame:
    """Each line with its customer's cumulative revenue, oldest first."""
    return customer_window_report(lines).select(
        "customer_id", "order_id", "order_item_id", "order_date", "revenue", "running_spend"
    )


ORDER_RECENCY_RANK_SQL = f"""
SELECT customer_id, order_id, order_item_id, order_date, order_rank FROM ({CUSTOMER_WINDOW_REPORT_SQL})
"""

RUNNING_SPEND_SQL = f"""
SELECT customer_id, order_id, order_item_id, order_date, revenue, running_spend FROM ({CUSTOMER_WINDOW_REPORT_SQL})
"""
