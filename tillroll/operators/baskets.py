"""Market baskets: products bought together, frequent product sets and rules.

Every order is a basket: the set of its distinct products, which may be empty. The
frequent sets are mined with Spark's parallel FP-growth, which builds
conditional trees per item group on the executors and never lists every pair
of products in a basket. Rules are derived from the frequent sets with joins.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.1
MIN_PAIR_ORDERS = 20


def baskets(items: DataFrame) -> DataFrame:
    """One row per order id: its distinct products, sorted by code point; none if no line names one."""
    return (
        items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("product_id")).alias("items"))
    )


def _mine(basket_rows: DataFrame, n: int, min_count: int) -> DataFrame:
    """Product sets in at least ``min_count`` of the ``n`` baskets, with their basket counts."""
    if n == 0:
        return basket_rows.sparkSession.createDataFrame([], "items array<string>, orders bigint")
    # Spark requires ceil(minSupport * n) baskets; aim half a basket below the
    # wanted count so that rounding cannot lift the threshold by one.
    support = max(min_count - 0.5, 0.0) / n
    model = FPGrowth(itemsCol="items", minSupport=min(support, 1.0), minConfidence=1.0).fit(basket_rows)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("orders"))


def frequent_itemsets_with_count(items: DataFrame, min_support: float = MIN_SUPPORT) -> tuple[DataFrame, int]:
    """The frequent product sets and the number of baskets they were mined from."""
    rows = baskets(items).cache()
    n = rows.count()
    min_count = max(math.ceil(min_support * n), 1)
    sets = _mine(rows.select("items"), n, min_count)
    return (
        sets.select(
            "items",
            F.size("items").alias("size"),
            "orders",
            (F.col("orders") / F.lit(float(max(n, 1)))).alias("support"),
        ),
        n,
    )


def frequent_itemsets(items: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """All product sets in at least ceil(min_support x baskets) baskets."""
    return frequent_itemsets_with_count(items, min_support)[0]


def product_pair_counts(items: DataFrame, min_orders: int = MIN_PAIR_ORDERS) -> DataFrame:
    """Pairs of products in at least ``min_orders`` orders together.

    Only products in that many orders can be in such a pair. The others are left
    out before each basket is spread into its pairs, a row per product first, so
    that a large basket is not one row's work.
    """
    bought = items.where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()
    common = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    rows = baskets(bought.join(common, "product_id", "left_semi"))
    first = rows.select("items", F.posexplode("items").alias("place", "product_a"))
    later = F.slice("items", F.col("place") + 2, F.size("items"))
    pairs = first.select("product_a", F.explode(later).alias("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    return counted.where(F.col("orders") >= min_orders)


def association_rules(itemsets: DataFrame, n_baskets: int, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules antecedent -> consequent from frequent sets, with confidence, lift and support.

    Every subset of a frequent set is frequent, so the antecedent's and the
    consequent's counts are found by joining the sets to themselves.
    """
    sets = itemsets.select("items", "orders")
    rules = (
        itemsets.where(F.col("size") >= 2)
        .select("items", F.col("orders").alias("set_orders"), "support", F.explode("items").alias("consequent"))
        .withColumn("antecedent", F.array_sort(F.array_except("items", F.array("consequent"))))
    )
    ante = sets.select(F.col("items").alias("antecedent"), F.col("orders").alias("ante_orders"))
    single = sets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("orders").alias("cons_orders")
    )
    confidence = F.col("set_orders") / F.col("ante_orders")
    return (
        rules.join(ante, "antecedent")
        .join(single, "consequent")
        .where(confidence >= F.lit(min_confidence))
        .select(
            "antecedent",
            "consequent",
            confidence.alias("confidence"),
            (confidence / (F.col("cons_orders") / F.lit(float(max(n_baskets, 1))))).alias("lift"),
            "support",
        )
    )


def product_association_rules(
    items: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    sets, n = frequent_itemsets_with_count(items, min_support)
    return association_rules(sets, n, min_confidence)


PRODUCT_PAIR_COUNTS_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
SELECT a.product_id AS product_a, c.product_id AS product_b, COUNT(*) AS orders
FROM b a JOIN b c ON a.order_id = c.order_id AND a.product_id < c.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= {MIN_PAIR_ORDERS}
"""
