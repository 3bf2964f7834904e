"""Why a month's revenue moved: by what was sold, and by what was loaded or corrected later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import line_revenue, money, month_start, utc_date


def revenue_change_drivers(lines: DataFrame) -> DataFrame:
    """Per month its change in revenue, split into units sold, prices charged, and products that came or went.

    Months without lines in the month before are left out. A product with units in
    both months explains its change by volume at the old mean price and by price;
    any other product's change counts as assortment. Lines without product, date,
    quantity or price are ignored.
    """
    known = lines.where("product_id IS NOT NULL AND order_date IS NOT NULL AND revenue IS NOT NULL")
    sold = known.groupBy("product_id", month_start("order_date").alias("month")).agg(
        F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue")
    )
    # Each row counts for its own month and, as what was before, for the next one.
    sides = F.array(
        F.struct(F.col("month"), F.lit(True).alias("now")),
        F.struct(F.add_months("month", 1).alias("month"), F.lit(False).alias("now")),
    )
    sides = sold.select("product_id", "units", "revenue", F.inline(sides))

    def total(column: str, now: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("now") == now, F.col(column))), F.lit(0))

    pairs = sides.groupBy("product_id", "month").agg(
        total("units", False).alias("u0"),
        total("units", True).alias("u1"),
        money(total("revenue", False)).alias("r0"),
        money(total("revenue", True)).alias("r1"),
        F.max("now").alias("now"),
        F.min("now").alias("only_now"),
    )
    stayed = (F.col("u0") > 0) & (F.col("u1") > 0)
    price = F.try_divide(F.col("r0").cast("double"), F.col("u0").cast("double"))
    volume, priced = (F.col("u1") - F.col("u0")) * price, F.col("r1").cast("double") - F.col("u1") * price
    months = pairs.groupBy("month").agg(
        money(F.sum("r1")).alias("revenue"),
        money(F.sum(F.col("r1") - F.col("r0"))).alias("revenue_change"),
        F.sum(F.when(stayed, volume).otherwise(0.0)).alias("volume_effect"),
        F.sum(F.when(stayed, priced).otherwise(0.0)).alias("price_effect"),
        money(F.sum(F.when(stayed, F.lit(0)).otherwise(F.col("r1") - F.col("r0")))).alias("assortment_effect"),
        (F.max("now") & ~F.min("only_now")).alias("both"),
    )
    return months.where("both").drop("both")


REVENUE_CHANGE_DRIVERS_SQL = """
WITH s AS (
  SELECT i.product_id, CAST(date_trunc('month', h.order_date) AS DATE) AS month,
         sum(i.quantity) AS u, sum(i.quantity * i.price) AS r
  FROM order_items i JOIN order_headers h ON i.order_id = h.order_id
  WHERE i.product_id IS NOT NULL AND h.order_date IS NOT NULL AND i.quantity IS NOT NULL AND i.price IS NOT NULL
  GROUP BY ALL),
months AS (SELECT DISTINCT month FROM s),
pairs AS (
  SELECT m.month, coalesce(a.u, 0) AS u1, coalesce(a.r, 0) AS r1, coalesce(b.u, 0) AS u0, coalesce(b.r, 0) AS r0
  FROM months m CROSS JOIN (SELECT DISTINCT product_id FROM s) p
  LEFT JOIN s a ON a.product_id = p.product_id AND a.month = m.month
  LEFT JOIN s b ON b.product_id = p.product_id AND b.month = m.month - INTERVAL 1 MONTH
  WHERE m.month - INTERVAL 1 MONTH IN (SELECT month FROM months))
SELECT month, sum(r1) AS revenue, sum(r1 - r0) AS revenue_change,
       coalesce(sum((u1 - u0) * CAST(r0 AS DOUBLE) / u0) FILTER (u0 > 0 AND u1 > 0), 0) AS volume_effect,
       coalesce(sum(CAST(r1 AS DOUBLE) - u1 * CAST(r0 AS DOUBLE) / u0) FILTER (u0 > 0 AND u1 > 0), 0) AS price_effect,
       coalesce(sum(r1 - r0) FILTER (NOT (u0 > 0 AND u1 > 0)), 0) AS assortment_effect
FROM pairs GROUP BY month
"""


def _spans(rows: DataFrame, key: str, version: list[str]) -> DataFrame:
    """The version of each ``key`` that is current at each monthly closing, with the first closing and that of the next.

    A row is known from the start of the month after its load. The greatest
    ``version``, which begins with the load time, is current.
    """
    closing = F.add_months(month_start(utc_date("ingested_at")), 1)
    newest = rows.where(F.col(key).isNotNull()).groupBy(key, closing.alias("since"))
    newest = newest.agg(F.max(F.struct(*version)).alias("row"))
    until = F.lead("since").over(Window.partitionBy(key).orderBy("since"))
    return newest.select("since", until.alias("until"), key, *(f"row.{c}" for c in version if c != "ingested_at"))


def monthly_revenue_restatements(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Per order month and monthly closing at which its figures changed: revenue, lines and the change in revenue.

    A closing, the start of a month, knows what was loaded before it, and of each
    order and line only the newest version. Each pair of versions adds to its
    month when both are current and is taken off again when one is replaced, so
    no closing is computed from the start.
    """
    orders = _spans(headers, "order_id", ["ingested_at", "customer_id", "order_date", "status"])
    orders = orders.where("order_date IS NOT NULL").select(
        "order_id", month_start("order_date").alias("month"), F.col("since").alias("from"), F.col("until").alias("to")
    )
    lines = _spans(items, "order_item_id", ["ingested_at", "quantity", "price", "order_id", "product_id"])
    sums = lines.where("order_id IS NOT NULL").groupBy("order_id", "since", "until").agg(
        F.coalesce(F.sum(line_revenue()), F.lit(0)).alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    # A month's first closing is the start of the next one.
    start, end = F.greatest("since", "from", F.add_months("month", 1)), F.least("until", "to")
    both = sums.join(orders, "order_id").select("month", "revenue", "lines", start.alias("start"), end.alias("end"))
    both = both.where("end IS NULL OR start < end")
    steps = F.array(
        F.struct(F.col("start").alias("closing"), F.lit(1).alias("sign")),
        F.struct(F.col("end").alias("closing"), F.lit(-1).alias("sign")),
    )
    steps = both.select("month", "revenue", "lines", F.inline(steps)).where("closing IS NOT NULL")
    changes = steps.groupBy("month", "closing").agg(
        money(F.sum(F.col("revenue") * F.col("sign"))).alias("revenue_change"),
        F.sum(F.col("lines") * F.col("sign")).alias("line_change"),
    )
    # One row per month and closing is left by now.
    upto = Window.partitionBy("month").orderBy("closing")
    return changes.select(
        "month",
        "closing",
        money(F.sum("revenue_change").over(upto)).alias("revenue"),
        F.sum("line_change").over(upto).alias("lines"),
        "revenue_change",
        "line_change",
    ).where("revenue_change != 0 OR line_change != 0").drop("line_change")


MONTHLY_REVENUE_RESTATEMENTS_SQL = """
WITH loads AS (SELECT timezone('UTC', ingested_at) AS t FROM order_headers UNION ALL SELECT timezone('UTC', ingested_at) FROM order_items),
closings AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(t)) + INTERVAL 1 MONTH,
                                     date_trunc('month', max(t)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS closing
  FROM loads),
h AS (
  SELECT c.closing, h.* FROM order_headers h JOIN closings c ON timezone('UTC', h.ingested_at) < c.closing
  WHERE order_id IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY c.closing, order_id ORDER BY ingested_at DESC, customer_id DESC NULLS LAST,
                             order_date DESC NULLS LAST, status DESC NULLS LAST) = 1),
i AS (
  SELECT c.closing, i.* FROM order_items i JOIN closings c ON timezone('UTC', i.ingested_at) < c.closing
  WHERE order_item_id IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY c.closing, order_item_id ORDER BY ingested_at DESC, quantity DESC NULLS LAST,
                             price DESC NULLS LAST, order_id DESC NULLS LAST, product_id DESC NULLS LAST) = 1),
figures AS (
  SELECT CAST(date_trunc('month', h.order_date) AS DATE) AS month, closing,
         coalesce(sum(i.quantity * i.price), 0) AS revenue, COUNT(*) AS lines
  FROM h JOIN i USING (closing, order_id) WHERE h.order_date IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT m.month, c.closing, coalesce(f.revenue, 0) AS revenue, coalesce(f.lines, 0) AS lines
  FROM (SELECT DISTINCT month FROM figures) m JOIN closings c ON c.closing > m.month
  LEFT JOIN figures f ON f.month = m.month AND f.closing = c.closing),
steps AS (
  SELECT *, revenue - coalesce(lag(revenue) OVER w, 0) AS revenue_change, lines - coalesce(lag(lines) OVER w, 0) AS line_change
  FROM grid WINDOW w AS (PARTITION BY month ORDER BY closing))
SELECT month, closing, revenue, lines, revenue_change FROM steps WHERE revenue_change != 0 OR line_change != 0
"""
