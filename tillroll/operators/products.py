"""Product and category reports.

A best seller can be on a tenth of all lines, so lines are never shuffled by
``product_id`` row by row. Each report first aggregates lines to one row per
product (and report key), which Spark does partially on the map side, and then
joins the fixed-size catalogue, broadcast after a size check. A catalogue row
that appears twice counts twice, as a row-level join would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import money, month_start, safe_ratio, status_is, week_start
from tillroll.operators.dims import bounded_broadcast
from tillroll.operators.lines import with_revenue
from tillroll.operators.orders import LINES_CTE

# The five catalogue categories, spelled exactly; any other text counts as "other".
CATEGORIES = ["Electronics", "Clothing", "Books", "Home", "Sports"]


def catalogue(products: DataFrame, *cols: str) -> DataFrame:
    """The catalogue's ``product_id`` and ``cols``, broadcast when it is small enough."""
    return bounded_broadcast(products.select("product_id", *cols))


def _per_product(items_or_lines: DataFrame, keys: list[str], aggs: list) -> DataFrame:
    return (
        items_or_lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id", *keys)
        .agg(*aggs)
    )


def product_revenue(products: DataFrame, items: DataFrame) -> DataFrame:
    """Per (product_id, product_name) of the catalogue: revenue of the matching lines."""
    per_product = _per_product(with_revenue(items), [], [F.sum("revenue").alias("revenue")])
    return (
        per_product.join(catalogue(products, "product_name"), "product_id")
        .groupBy("product_id", "product_name")
        .agg(F.sum("revenue").alias("revenue"))
    )


def category_revenue(products: DataFrame, items: DataFrame) -> DataFrame:
    """Per category as stored: revenue of the matching lines."""
    per_product = _per_product(with_revenue(items), [], [F.sum("revenue").alias("revenue")])
    return (
        per_product.join(catalogue(products, "category"), "product_id")
        .groupBy("category")
        .agg(F.sum("revenue").alias("revenue"))
    )


def unsold_products(products: DataFrame, items: DataFrame) -> DataFrame:
    """Catalogue rows whose product is on no line; null item keys are ignored.

    Lines are reduced to their distinct product ids first, so the anti-join
    probes a table no larger than the catalogue.
    """
    sold = items.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    return products.join(sold, "product_id", "left_anti")


def top_products(products: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with most revenue (nulls last), ties by id then name."""
    order = [F.col("revenue").desc_nulls_last(), F.col("product_id").asc(), F.col("product_name").asc_nulls_first()]
    top = product_revenue(products, items).orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def product_insights_sections(products: DataFrame, items: DataFrame, n: int = 10) -> dict[str, DataFrame]:
    """The three sections of the product report, in the report's common columns."""
    top = top_products(products, items, n).select(
        F.lit("top_product").alias("section"),
        F.col("rank").cast("int").alias("rank"),
        "product_id",
        "product_name",
        F.lit(None).cast("string").alias("category"),
        money("revenue").alias("revenue"),
    )
    cat_order = [F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_first()]
    cats = category_revenue(products, items)
    cats = cats.select(
        F.lit("category").alias("section"),
        F.row_number().over(Window.orderBy(*cat_order)).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("product_id"),
        F.lit(None).cast("string").alias("product_name"),
        "category",
        money("revenue").alias("revenue"),
    )
    unsold = unsold_products(products, items).select(
        F.lit("unsold").alias("section"),
        F.lit(None).cast("int").alias("rank"),
        "product_id",
        "product_name",
        "category",
        F.lit(None).cast("decimal(33,2)").alias("revenue"),
    )
    return {"top_product": top, "category": cats, "unsold": unsold}


def product_insights_report(products: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    sections = product_insights_sections(products, items, n)
    return sections["top_product"].unionByName(sections["category"]).unionByName(sections["unsold"])


PRODUCT_INSIGHTS_REPORT_SQL = """
WITH sales AS (
  SELECT p.product_id, p.product_name, p.category, i.quantity * i.price AS revenue
  FROM order_items i JOIN products p ON i.product_id = p.product_id),
tp AS (SELECT product_id, product_name, SUM(revenue) AS revenue FROM sales GROUP BY product_id, product_name),
tpr AS (
  SELECT 'top_product' AS section,
         CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, product_id ASC, product_name ASC NULLS FIRST)
              AS INTEGER) AS rank,
         product_id, product_name, CAST(NULL AS VARCHAR) AS category, revenue FROM tp),
cat AS (SELECT category, SUM(revenue) AS revenue FROM sales GROUP BY category),
catr AS (
  SELECT 'category' AS section,
         CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, category ASC NULLS FIRST) AS INTEGER) AS rank,
         CAST(NULL AS VARCHAR) AS product_id, CAST(NULL AS VARCHAR) AS product_name, category, revenue FROM cat),
uns AS (
  SELECT 'unsold' AS section, CAST(NULL AS INTEGER) AS rank, p.product_id, p.product_name, p.category,
         CAST(NULL AS DECIMAL(33, 2)) AS revenue
  FROM products p WHERE p.product_id NOT IN (SELECT product_id FROM order_items WHERE product_id IS NOT NULL))
SELECT * FROM tpr WHERE rank <= 10
UNION ALL SELECT * FROM catr
UNION ALL SELECT * FROM uns
"""


def top_products_per_category(products: DataFrame, items: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest-revenue products of each category (nulls last, then id)."""
    per_product = _per_product(with_revenue(items), [], [F.sum("revenue").alias("revenue")])
    per_cat = (
        per_product.join(catalogue(products, "category"), "product_id")
        .groupBy("category", "product_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id"))
    return (
        per_cat.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("category", "rank", "product_id", money("revenue").alias("revenue"))
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH s AS (
  SELECT p.category, p.product_id, SUM(i.quantity * i.price) AS revenue
  FROM order_items i JOIN products p ON i.product_id = p.product_id GROUP BY p.category, p.product_id),
r AS (
  SELECT category,
         CAST(ROW_NUMBER() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product_id)
              AS INTEGER) AS rank,
         product_id, revenue FROM s)
SELECT * FROM r WHERE rank <= 5
"""


def monthly_category_revenue(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue, units and lines per (order month, category)."""
    per_product = _per_product(
        lines.withColumn("month", month_start("order_date")),
        ["month"],
        [F.sum("revenue").alias("revenue"), F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines")],
    )
    return (
        per_product.join(catalogue(products, "category"), "product_id")
        .groupBy("month", "category")
        .agg(
            money(F.sum("revenue")).alias("revenue"),
            F.sum("units").cast("bigint").alias("units"),
            F.sum("lines").cast("bigint").alias("lines"),
        )
    )


MONTHLY_CATEGORY_REVENUE_SQL = f"""
WITH {LINES_CTE}
SELECT CAST(date_trunc('month', l.order_date) AS DATE) AS month, p.category,
       SUM(l.revenue) AS revenue, SUM(l.quantity) AS units, COUNT(*) AS lines
FROM lines l JOIN products p ON l.product_id = p.product_id
GROUP BY 1, 2
"""


def cancellation_rate_by_category(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Per category: lines with a status, cancelled lines, their share and revenue."""
    cancelled = status_is("status", "CANCELLED")
    per_product = _per_product(
        lines,
        [],
        [
            F.count("status").alias("lines"),
            F.count(F.when(cancelled, 1)).alias("cancelled_lines"),
            F.sum(F.when(cancelled, F.col("revenue"))).alias("cancelled_revenue"),
        ],
    )
    return (
        per_product.join(catalogue(products, "category"), "product_id")
        .groupBy("category")
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("cancelled_lines").cast("bigint").alias("cancelled_lines"),
            money(F.sum("cancelled_revenue")).alias("cancelled_revenue"),
        )
        .select(
            "category",
            "lines",
            "cancelled_lines",
            safe_ratio("cancelled_lines", "lines").alias("cancel_rate"),
            "cancelled_revenue",
        )
    )


CANCELLATION_RATE_BY_CATEGORY_SQL = f"""
WITH {LINES_CTE},
s AS (
  SELECT p.category, l.status, l.revenue, upper(trim(l.status)) = 'CANCELLED' AS c
  FROM lines l JOIN products p ON l.product_id = p.product_id)
SELECT category, COUNT(status) AS lines, COUNT(*) FILTER (WHERE c) AS cancelled_lines,
       CAST(COUNT(*) FILTER (WHERE c) AS DOUBLE) / NULLIF(COUNT(status), 0) AS cancel_rate,
       SUM(revenue) FILTER (WHERE c) AS cancelled_revenue
FROM s GROUP BY category
"""


def category_status_rollup(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue and lines by (category, status), with category subtotals and a grand total."""
    per_product = _per_product(
        lines, ["status"], [F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines")]
    )
    level = (
        F.when(F.col("gid") == 0, "category_status").when(F.col("gid") == 1, "category").otherwise("all")
    )
    return (
        per_product.join(catalogue(products, "category"), "product_id")
        .rollup("category", "status")
        .agg(
            money(F.sum("revenue")).alias("revenue"),
            F.sum("lines").cast("bigint").alias("lines"),
            F.grouping_id().alias("gid"),
        )
        .select(level.alias("level"), "category", "status", "revenue", "lines")
    )


CATEGORY_STATUS_ROLLUP_SQL = f"""
WITH {LINES_CTE},
s AS (SELECT p.category, l.status, l.revenue FROM lines l JOIN products p ON l.product_id = p.product_id)
SELECT 'category_status' AS level, category, status, SUM(revenue) AS revenue, COUNT(*) AS lines
FROM s GROUP BY category, status
UNION ALL SELECT 'category', category, NULL, SUM(revenue), COUNT(*) FROM s GROUP BY category
UNION ALL SELECT 'all', NULL, NULL, SUM(revenue), COUNT(*) FROM s
"""


def weekly_category_pivot(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Weekly revenue with one column per catalogue category and one for any other text."""
    per_product = _per_product(
        lines.where(F.col("order_date").isNotNull()).withColumn("week_start", week_start("order_date")),
        ["week_start"],
        [F.sum("revenue").alias("revenue")],
    )
    joined = per_product.join(catalogue(products, "category"), "product_id")
    known = F.col("category").isin(CATEGORIES)
    sums = [
        F.coalesce(money(F.sum(F.when(F.col("category") == c, F.col("revenue")))), F.lit(0).cast("decimal(33,2)"))
        .alias(c.lower())
        for c in CATEGORIES
    ]
    other = F.coalesce(
        money(F.sum(F.when(F.col("category").isNull() | ~known, F.col("revenue")))),
        F.lit(0).cast("decimal(33,2)"),
    ).alias("other")
    return joined.groupBy("week_start").agg(*sums, other)


WEEKLY_CATEGORY_PIVOT_SQL = f"""
WITH {LINES_CTE},
s AS (
  SELECT CAST(date_trunc('week', l.order_date) AS DATE) AS week_start, p.category, l.revenue
  FROM lines l JOIN products p ON l.product_id = p.product_id WHERE l.order_date IS NOT NULL)
SELECT week_start,
  COALESCE(SUM(revenue) FILTER (WHERE category = 'Electronics'), 0) AS electronics,
  COALESCE(SUM(revenue) FILTER (WHERE category = 'Clothing'), 0) AS clothing,
  COALESCE(SUM(revenue) FILTER (WHERE category = 'Books'), 0) AS books,
  COALESCE(SUM(revenue) FILTER (WHERE category = 'Home'), 0) AS home,
  COALESCE(SUM(revenue) FILTER (WHERE category = 'Sports'), 0) AS sports,
  COALESCE(SUM(revenue) FILTER (WHERE category IS NULL
    OR category NOT IN ('Electronics', 'Clothing', 'Books', 'Home', 'Sports')), 0) AS other
FROM s GROUP BY week_start
"""


def price_deviation_report(products: DataFrame, items: DataFrame) -> DataFrame:
    """Per catalogued product: sold lines, lines at no catalogue price, least and greatest price.

    Lines are reduced to distinct (product, price) with counts before they meet
    the catalogue, so the hot products collapse to a handful of rows.
    """
    per_price = (
        items.where(F.col("product_id").isNotNull() & F.col("price").isNotNull())
        .groupBy("product_id", "price")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    known = bounded_broadcast(products.select("product_id").distinct())
    listed = bounded_broadcast(
        products.where(F.col("price").isNotNull())
        .select(F.col("product_id").alias("listed_id"), F.col("price").alias("list_price"))
        .distinct()
    )
    matched = per_price.join(known, "product_id").join(
        listed,
        (F.col("product_id") == F.col("listed_id")) & (F.col("price") == F.col("list_price")),
        "left",
    )
    return matched.groupBy("product_id").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum(F.when(F.col("list_price").isNull(), F.col("lines")).otherwise(0)).cast("bigint").alias("off_lines"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


PRICE_DEVIATION_REPORT_SQL = """
WITH cat AS (SELECT DISTINCT product_id, price FROM products WHERE price IS NOT NULL),
i AS (
  SELECT * FROM order_items
  WHERE product_id IS NOT NULL AND price IS NOT NULL
    AND product_id IN (SELECT product_id FROM products))
SELECT i.product_id, COUNT(*) AS lines,
       SUM(CASE WHEN cat.price IS NULL THEN 1 ELSE 0 END) AS off_lines,
       MIN(i.price) AS min_price, MAX(i.price) AS max_price
FROM i LEFT JOIN cat ON cat.product_id = i.product_id AND cat.price = i.price
GROUP BY i.product_id
"""


def product_sales_span(lines: DataFrame) -> DataFrame:
    """Per sold product: first and last order day, days with sales, units and lines."""
    per_day = (
        lines.where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("product_id", "order_date")
        .agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines"))
    )
    return per_day.groupBy("product_id").agg(
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.count(F.lit(1)).alias("sale_days"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("lines").cast("bigint").alias("lines"),
    )


PRODUCT_SALES_SPAN_SQL = f"""
WITH {LINES_CTE}
SELECT product_id, MIN(order_date) AS first_date, MAX(order_date) AS last_date,
       COUNT(DISTINCT order_date) AS sale_days, SUM(quantity) AS units, COUNT(*) AS lines
FROM lines WHERE product_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY product_id
"""

TREND_START = "2025-01-01"
TREND_DAYS = 365
TREND_HORIZON = 30


def category_revenue_trend(
    products: DataFrame,
    lines: DataFrame,
    start: str = TREND_START,
    days: int = TREND_DAYS,
    horizon: int = TREND_HORIZON,
) -> DataFrame:
    """Least-squares line through each category's daily revenue, and the next ``horizon`` days.

    Day x runs over 0..days-1 from ``start``; a day without lines has revenue 0,
    so the fit only needs the sums of y and x*y over days with sales, and the
    closed-form sums of x and x squared.
    """
    n = float(days)
    sx = days * (days - 1) / 2.0
    sxx = (days - 1) * days * (2 * days - 1) / 6.0
    future_x = sum(range(days, days + horizon))
    x = F.datediff(F.col("order_date"), F.lit(start).cast("date"))
    in_range = (x >= 0) & (x < days)
    per_product = _per_product(
        lines.withColumn("x", F.when(in_range, x)),
        ["x"],
        [F.sum("revenue").alias("y")],
    )
    sums = (
        per_product.join(catalogue(products, "category"), "product_id")
        .groupBy("category")
        .agg(
            F.coalesce(F.sum(F.when(F.col("x").isNotNull(), F.col("y"))), F.lit(0)).cast("double").alias("sy"),
            F.coalesce(F.sum(F.when(F.col("x").isNotNull(), F.col("y") * F.col("x"))), F.lit(0))
            .cast("double")
            .alias("sxy"),
        )
    )
    slope = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(n * sxx - sx * sx)
    return sums.select("category", slope.alias("slope"), "sy").select(
        "category",
        "slope",
        ((F.col("sy") - F.col("slope") * F.lit(sx)) / F.lit(n)).alias("intercept"),
    ).select(
        "category",
        "slope",
        "intercept",
        (F.lit(float(horizon)) * F.col("intercept") + F.col("slope") * F.lit(float(future_x))).alias("forecast_30"),
    )


CATEGORY_REVENUE_TREND_SQL = f"""
WITH {LINES_CTE},
s AS (SELECT p.category, l.order_date, l.revenue FROM lines l JOIN products p ON l.product_id = p.product_id),
cats AS (SELECT DISTINCT category FROM s),
days AS (SELECT range AS x FROM range(365)),
daily AS (
  SELECT category, CAST(order_date - DATE '2025-01-01' AS INTEGER) AS x, SUM(revenue) AS y FROM s
  WHERE order_date >= DATE '2025-01-01' AND order_date < DATE '2026-01-01' GROUP BY 1, 2),
grid AS (
  SELECT c.category, d.x, COALESCE(CAST(daily.y AS DOUBLE), 0) AS y
  FROM cats c CROSS JOIN days d
  LEFT JOIN daily ON daily.category IS NOT DISTINCT FROM c.category AND daily.x = d.x),
fit AS (SELECT category, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept FROM grid GROUP BY category)
SELECT category, slope, intercept, 30 * intercept + slope * 11385 AS forecast_30 FROM fit
"""


def top_products_report(products: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best sellers by revenue with their rank."""
    return top_products(products, items, n).select(
        F.col("rank").cast("int").alias("rank"), "product_id", "product_name", money("revenue").alias("revenue")
    )


def category_revenue_report(products: DataFrame, items: DataFrame) -> DataFrame:
    return category_revenue(products, items).select("category", money("revenue").alias("category_revenue"))


UNSOLD_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, p.category, p.price FROM products p
WHERE p.product_id NOT IN (SELECT product_id FROM order_items WHERE product_id IS NOT NULL)
"""

TOP_PRODUCTS_SQL = """
WITH tp AS (
  SELECT p.product_id, p.product_name, SUM(i.quantity * i.price) AS revenue
  FROM order_items i JOIN products p ON i.product_id = p.product_id GROUP BY p.product_id, p.product_name),
r AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, product_id, product_name NULLS FIRST) AS INTEGER)
           AS rank, product_id, product_name, revenue FROM tp)
SELECT * FROM r WHERE rank <= 10
"""

CATEGORY_REVENUE_SQL = """
SELECT p.category, SUM(i.quantity * i.price) AS category_revenue
FROM order_items i JOIN products p ON i.product_id = p.product_id GROUP BY p.category
"""


def product_revenue_report(products: DataFrame, items: DataFrame) -> DataFrame:
    revenue = product_revenue(products, items)
    return revenue.select("product_id", "product_name", money("revenue").alias("total_revenue"))


PRODUCT_REVENUE_SQL = """
SELECT p.product_id, p.product_name, SUM(i.quantity * i.price) AS total_revenue
FROM order_items i JOIN products p ON i.product_id = p.product_id GROUP BY p.product_id, p.product_name
"""
