"""Order-level reports over the order lines.

Each report groups the lines of ``order_lines`` (headers joined to items) by a
low-cardinality key, so Spark aggregates partially on the map side and only a
few rows per task cross the shuffle. Where a report needs one value per order,
lines are first reduced to ``(key, order_id)`` and then rolled up again, which
replaces a distinct aggregation by two ordinary ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import money, safe_ratio, utc_date
from tillroll.operators.dims import join_null_safe

# Shared CTE for the SQL below: every (line, header) pair.
LINES_CTE = """
lines AS (
  SELECT h.order_id, h.customer_id, h.order_date, h.status,
         i.order_item_id, i.product_id, i.quantity, i.price, i.ingested_at,
         i.quantity * i.price AS revenue
  FROM order_items i JOIN order_headers h ON i.order_id = h.order_id
)"""


def revenue_by_status(lines: DataFrame) -> DataFrame:
    """Revenue, line count and mean line revenue per status as stored.

    ``order_count`` counts lines, not distinct orders; ``avg_order_value`` is the
    mean revenue of lines whose revenue is not null.
    """
    return lines.groupBy("status").agg(
        money(F.sum("revenue")).alias("total_revenue"),
        F.count(F.lit(1)).alias("order_count"),
        safe_ratio(F.sum("revenue"), F.count("revenue")).alias("avg_order_value"),
    )


REVENUE_BY_STATUS_SQL = f"""
WITH {LINES_CTE}
SELECT status, SUM(revenue) AS total_revenue, COUNT(*) AS order_count,
       CAST(SUM(revenue) AS DOUBLE) / NULLIF(COUNT(revenue), 0) AS avg_order_value
FROM lines GROUP BY status
"""


def order_values(lines: DataFrame) -> DataFrame:
    """One row per (status, order_id) with the summed revenue of its lines."""
    return lines.groupBy("status", "order_id").agg(F.sum("revenue").alias("order_value"))


def order_value_by_status(lines: DataFrame) -> DataFrame:
    """Whole orders per status: count, total, mean, least and greatest order value."""
    return (
        order_values(lines)
        .groupBy("status")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            money(F.sum("order_value"), 38).alias("total_value"),
            safe_ratio(F.sum("order_value"), F.count("order_value")).alias("avg_order_value"),
            money(F.min("order_value")).alias("min_order_value"),
            money(F.max("order_value")).alias("max_order_value"),
        )
    )


ORDER_VALUE_BY_STATUS_SQL = f"""
WITH {LINES_CTE},
ov AS (SELECT status, order_id, SUM(revenue) AS v FROM lines GROUP BY status, order_id)
SELECT status, COUNT(*) AS orders, SUM(v) AS total_value,
       CAST(SUM(v) AS DOUBLE) / NULLIF(COUNT(v), 0) AS avg_order_value,
       MIN(v) AS min_order_value, MAX(v) AS max_order_value
FROM ov GROUP BY status
"""


def order_value_outliers(lines: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Orders whose value exceeds mean + ``sigmas`` x sample deviation of their status."""
    values = order_values(lines).where(F.col("order_value").isNotNull())
    stats = values.groupBy("status").agg(
        F.avg(F.col("order_value").cast("double")).alias("mean"),
        F.stddev_samp(F.col("order_value").cast("double")).alias("sd"),
        F.count(F.lit(1)).alias("n"),
    )
    joined = join_null_safe(values, stats, ["status"])
    flagged = joined.where(
        (F.col("n") >= 2)
        & (F.col("sd") > 0)
        & (F.col("order_value").cast("double") > F.col("mean") + F.lit(sigmas) * F.col("sd"))
    )
    return flagged.select(
        "status",
        "order_id",
        money("order_value").alias("order_value"),
        ((F.col("order_value").cast("double") - F.col("mean")) / F.col("sd")).alias("z"),
    )


ORDER_VALUE_OUTLIERS_SQL = f"""
WITH {LINES_CTE},
ov AS (SELECT status, order_id, SUM(revenue) AS v FROM lines GROUP BY status, order_id),
vals AS (SELECT * FROM ov WHERE v IS NOT NULL),
st AS (SELECT status, AVG(CAST(v AS DOUBLE)) AS m, STDDEV_SAMP(CAST(v AS DOUBLE)) AS sd,
              COUNT(*) AS n FROM vals GROUP BY status)
SELECT vals.status, vals.order_id, vals.v AS order_value, (CAST(vals.v AS DOUBLE) - st.m) / st.sd AS z
FROM vals JOIN st ON vals.status IS NOT DISTINCT FROM st.status
WHERE st.n >= 2 AND st.sd > 0 AND CAST(vals.v AS DOUBLE) > st.m + 3 * st.sd
"""


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Per order day: revenue, lines, distinct orders and units."""
    per_order = lines.groupBy("order_date", "order_id").agg(
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
    )
    return per_order.groupBy("order_date").agg(
        money(F.sum("revenue")).alias("revenue"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
    )


DAILY_REVENUE_SQL = f"""
WITH {LINES_CTE}
SELECT order_date, SUM(revenue) AS revenue, COUNT(*) AS lines,
       COUNT(DISTINCT order_id) AS orders, SUM(quantity) AS units
FROM lines GROUP BY order_date
"""


def basket_size_histogram(items: DataFrame) -> DataFrame:
    """How many orders have exactly n item rows, for each n present."""
    sizes = (
        items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("lines_per_order"))
    )
    return sizes.groupBy("lines_per_order").agg(F.count(F.lit(1)).alias("orders"))


BASKET_SIZE_HISTOGRAM_SQL = """
WITH s AS (SELECT order_id, COUNT(*) AS n FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT n AS lines_per_order, COUNT(*) AS orders FROM s GROUP BY n
"""

def late_arrival_report(lines: DataFrame) -> DataFrame:
    """Lines per lateness bucket: days between the order day and the line's UTC load date."""
    lag = F.datediff(utc_date("ingested_at"), F.col("order_date"))
    bucket = F.when(lag <= 1, "0-1").when(lag <= 7, "2-7").when(lag <= 30, "8-30").otherwise("31+")
    return (
        lines.where(F.col("order_date").isNotNull())
        .select(bucket.alias("bucket"), lag.alias("lag_days"), "revenue")
        .groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            money(F.sum("revenue")).alias("revenue"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
        )
    )


LATE_ARRIVAL_REPORT_SQL = f"""
WITH {LINES_CTE},
l AS (SELECT CAST(timezone('UTC', ingested_at) AS DATE) - order_date AS lag, revenue
      FROM lines WHERE order_date IS NOT NULL)
SELECT CASE WHEN lag <= 1 THEN '0-1' WHEN lag <= 7 THEN '2-7' WHEN lag <= 30 THEN '8-30' ELSE '31+' END AS bucket,
       COUNT(*) AS lines, SUM(revenue) AS revenue, CAST(MAX(lag) AS INTEGER) AS max_lag_days
FROM l GROUP BY 1
"""


REWRITE_LATE_PARTITIONS_SQL = f"""
WITH {LINES_CTE}
SELECT order_date, COUNT(*) AS lines, SUM(revenue) AS revenue,
       bool_or(ingested_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00') AS rewritten
FROM lines GROUP BY order_date
"""
