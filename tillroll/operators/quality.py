"""Data-quality reports: join fan-out, dangling references, repeated keys and hot keys.

None of these materialises a join. Each side is first counted per key, and
the counts are joined: a key that holds a third of a table is one row there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import CLEAN_CTES


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _per_key(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def _pairs(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Number of rows of the inner equi-join of ``left`` and ``right`` on ``key``."""
    return (
        _per_key(left, key, "l")
        .join(_per_key(right, key, "r"), key)
        .agg(F.coalesce(F.sum(F.col("l") * F.col("r")), F.lit(0)).cast("bigint").alias("row_count"))
    )


def _customer_line_pairs(shoppers: DataFrame, headers: DataFrame, items: DataFrame) -> DataFrame:
    """Rows of shoppers x headers (customer_id) x items (order_id), counted without the join."""
    lines_per_order = _per_key(items, "order_id", "n_items")
    lines_per_customer = (
        headers.where(F.col("customer_id").isNotNull())
        .join(lines_per_order, "order_id")
        .groupBy("customer_id")
        .agg(F.sum("n_items").alias("n_lines"))
    )
    return (
        _per_key(shoppers, "customer_id", "n_shoppers")
        .join(lines_per_customer, "customer_id")
        .agg(F.coalesce(F.sum(F.col("n_shoppers") * F.col("n_lines")), F.lit(0)).cast("bigint").alias("row_count"))
    )


def join_counts(
    shoppers: DataFrame,
    products: DataFrame,
    headers: DataFrame,
    items: DataFrame,
    cleaned: tuple[DataFrame, DataFrame, DataFrame],
) -> DataFrame:
    """Row counts of the project's joins, raw and after cleaning, showing loss and fan-out."""
    parts = [
        ("order_lines", _pairs(items, headers, "order_id")),
        ("customer_lines", _customer_line_pairs(shoppers, headers, items)),
        ("product_sales", _pairs(items, products, "product_id")),
        ("clean_customer_lines", _customer_line_pairs(*cleaned)),
    ]
    return _union([df.select(F.lit(name).alias("relation"), "row_count") for name, df in parts])


JOIN_COUNTS_SQL = f"""
WITH {CLEAN_CTES}
SELECT 'order_lines' AS relation,
       (SELECT COUNT(*) FROM order_items i JOIN order_headers h ON i.order_id = h.order_id) AS row_count
UNION ALL SELECT 'customer_lines',
       (SELECT COUNT(*) FROM shoppers s JOIN order_headers h ON s.customer_id = h.customer_id
                                        JOIN order_items i ON h.order_id = i.order_id)
UNION ALL SELECT 'product_sales',
       (SELECT COUNT(*) FROM order_items i JOIN products p ON i.product_id = p.product_id)
UNION ALL SELECT 'clean_customer_lines',
       (SELECT COUNT(*) FROM cs JOIN co ON cs.customer_id = co.customer_id JOIN ci ON co.order_id = ci.order_id)
"""


def orphan_check(name: str, source: DataFrame, ref: str, target: DataFrame, key: str) -> DataFrame:
    """Rows of ``source`` whose ``ref`` is null, or matches no ``key`` of ``target``."""
    refs = source.groupBy(F.col(ref).alias("ref")).agg(F.count(F.lit(1)).alias("n"))
    keys = target.where(F.col(key).isNotNull()).select(F.col(key).alias("key")).distinct()
    joined = refs.join(keys, refs["ref"] == keys["key"], "left")
    has_ref = F.col("ref").isNotNull()
    return joined.agg(
        F.coalesce(F.sum(F.when(has_ref, F.col("n"))), F.lit(0)).cast("bigint").alias("checked_rows"),
        F.coalesce(F.sum(F.when(has_ref & F.col("key").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("orphan_rows"),
        F.coalesce(F.sum(F.when(~has_ref, F.col("n"))), F.lit(0)).cast("bigint").alias("null_rows"),
    ).select(F.lit(name).alias("check_name"), "checked_rows", "orphan_rows", "null_rows")


def referential_integrity_report(
    shoppers: DataFrame, products: DataFrame, headers: DataFrame, items: DataFrame, updates: DataFrame
) -> DataFrame:
    return _union(
        [
            orphan_check("item_order", items, "order_id", headers, "order_id"),
            orphan_check("item_product", items, "product_id", products, "product_id"),
            orphan_check("order_customer", headers, "customer_id", shoppers, "customer_id"),
            orphan_check("update_order", updates, "order_id", headers, "order_id"),
            orphan_check("order_without_items", headers, "order_id", items, "order_id"),
        ]
    )


def _orphan_sql(name: str, source: str, ref: str, target: str, key: str) -> str:
    return f"""SELECT '{name}' AS check_name, COUNT({ref}) AS checked_rows,
       COUNT(*) FILTER (WHERE {ref} IS NOT NULL
                        AND {ref} NOT IN (SELECT {key} FROM {target} WHERE {key} IS NOT NULL)) AS orphan_rows,
       COUNT(*) FILTER (WHERE {ref} IS NULL) AS null_rows
FROM {source}"""


REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    [
        _orphan_sql("item_order", "order_items", "order_id", "order_headers", "order_id"),
        _orphan_sql("item_product", "order_items", "product_id", "products", "product_id"),
        _orphan_sql("order_customer", "order_headers", "customer_id", "shoppers", "customer_id"),
        _orphan_sql("update_order", "order_updates", "order_id", "order_headers", "order_id"),
        _orphan_sql("order_without_items", "order_headers", "order_id", "order_items", "order_id"),
    ]
)

# Natural key of each table checked for repeats.
NATURAL_KEYS = {
    "shoppers": "customer_id",
    "products": "product_id",
    "order_headers": "order_id",
    "order_items": "order_item_id",
    "order_updates": "event_id",
}


def key_conflicts(name: str, df: DataFrame, key: str) -> DataFrame:
    """Null keys, distinct keys, repeated keys, keys with differing rows, and exact copies.

    Rows are first collapsed to distinct rows with their multiplicity, then to
    one row per key (null included), then to the single report row.
    """
    variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = variants.groupBy(key).agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("variants"),
        F.sum(F.col("n") - 1).alias("copies"),
    )
    keyed = F.col(key).isNotNull()
    return per_key.agg(
        F.coalesce(F.sum(F.when(~keyed, F.col("rows"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.count(F.when(keyed, 1)).alias("keys"),
        F.count(F.when(keyed & (F.col("rows") > 1), 1)).alias("repeated_keys"),
        F.count(F.when(keyed & (F.col("variants") > 1), 1)).alias("conflicting_keys"),
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("exact_copy_rows"),
    ).select(
        F.lit(name).alias("table_name"), "null_key_rows", "keys", "repeated_keys", "conflicting_keys", "exact_copy_rows"
    )


def conflicting_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([key_conflicts(name, tables[name], key) for name, key in NATURAL_KEYS.items()])


def _conflict_sql(name: str, key: str) -> str:
    return f"""SELECT '{name}' AS table_name,
  (SELECT COUNT(*) FROM {name} WHERE {key} IS NULL) AS null_key_rows,
  (SELECT COUNT(DISTINCT {key}) FROM {name}) AS keys,
  (SELECT COUNT(*) FROM (SELECT {key} FROM {name} WHERE {key} IS NOT NULL GROUP BY {key} HAVING COUNT(*) > 1))
    AS repeated_keys,
  (SELECT COUNT(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {name}) WHERE {key} IS NOT NULL
                         GROUP BY {key} HAVING COUNT(*) > 1)) AS conflicting_keys,
  (SELECT COUNT(*) FROM {name}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name})) AS exact_copy_rows"""


CONFLICTING_KEY_REPORT_SQL = "\nUNION ALL\n".join(_conflict_sql(n, k) for n, k in NATURAL_KEYS.items())

# Columns examined for hot keys, as (table, column).
HOT_KEY_COLUMNS = [
    ("order_items", "order_id"),
    ("order_items", "product_id"),
    ("order_headers", "customer_id"),
    ("order_headers", "order_date"),
]
MIN_SHARE = 0.01


def hot_keys(name: str, df: DataFrame, column: str, min_share: float = MIN_SHARE) -> DataFrame:
    """Values of ``column`` on at least ``min_share`` of the table's rows (nulls never reported)."""
    total = df.count()
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") >= F.lit(min_share * total))
        .select(
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"),
            "rows",
            (F.col("rows") / F.lit(float(max(total, 1)))).alias("share"),
        )
    )


def hot_key_report(tables: dict[str, DataFrame], min_share: float = MIN_SHARE) -> DataFrame:
    return _union([hot_keys(t, tables[t], c, min_share) for t, c in HOT_KEY_COLUMNS])


HOT_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, COUNT(*) AS rows,
       COUNT(*) / (SELECT COUNT(*) FROM {t}) AS share
FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}
HAVING COUNT(*) >= {MIN_SHARE} * (SELECT COUNT(*) FROM {t})"""
    for t, c in HOT_KEY_COLUMNS
)
