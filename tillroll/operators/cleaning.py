"""Cleaning: drop rows with missing keys, then rows equal in every column.

Deduplication is an aggregate over all columns, so Spark removes copies on the
map side before the shuffle; a large group of identical rows never reaches one
task whole. Rows that share a key but differ anywhere else are kept: which of
them is right is a business decision this step does not make.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.functions.columns import all_not_null

# Required keys of each cleaned table; products are not cleaned.
CLEAN_KEYS = {
    "shoppers": ["customer_id"],
    "order_headers": ["order_id", "customer_id"],
    "order_items": ["order_id", "product_id"],
}


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose ``keys`` are all non-null."""
    return df.where(all_not_null(*keys))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """One copy of each set of rows equal in every column (nulls equal to nulls)."""
    return df.dropDuplicates()


def clean(df: DataFrame, keys: list[str]) -> DataFrame:
    return drop_duplicate_rows(drop_null_keys(df, keys))


def clean_shop(shoppers: DataFrame, headers: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three cleaned inputs of the marts, each cleaned once."""
    return (
        clean(shoppers, CLEAN_KEYS["shoppers"]),
        clean(headers, CLEAN_KEYS["order_headers"]),
        clean(items, CLEAN_KEYS["order_items"]),
    )


CLEAN_TABLES_SQL = """
SELECT 'shoppers' AS table_name, (SELECT COUNT(*) FROM shoppers) AS rows_in,
       (SELECT COUNT(*) FROM shoppers WHERE customer_id IS NULL) AS null_key_rows,
       (SELECT COUNT(*) FROM shoppers WHERE customer_id IS NOT NULL)
         - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shoppers WHERE customer_id IS NOT NULL)) AS duplicate_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shoppers WHERE customer_id IS NOT NULL)) AS rows_out
UNION ALL
SELECT 'order_headers', (SELECT COUNT(*) FROM order_headers),
       (SELECT COUNT(*) FROM order_headers WHERE order_id IS NULL OR customer_id IS NULL),
       (SELECT COUNT(*) FROM order_headers WHERE order_id IS NOT NULL AND customer_id IS NOT NULL)
         - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_headers
                                  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL)),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_headers
                              WHERE order_id IS NOT NULL AND customer_id IS NOT NULL))
UNION ALL
SELECT 'order_items', (SELECT COUNT(*) FROM order_items),
       (SELECT COUNT(*) FROM order_items WHERE order_id IS NULL OR product_id IS NULL),
       (SELECT COUNT(*) FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
         - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items
                                  WHERE order_id IS NOT NULL AND product_id IS NOT NULL)),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items
                              WHERE order_id IS NOT NULL AND product_id IS NOT NULL))
"""

# Cleaned inputs as SQL views, shared by the mart queries below.
CLEAN_CTES = """
cs AS (SELECT DISTINCT * FROM shoppers WHERE customer_id IS NOT NULL),
co AS (SELECT DISTINCT * FROM order_headers WHERE order_id IS NOT NULL AND customer_id IS NOT NULL),
ci AS (SELECT DISTINCT * FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL)"""
