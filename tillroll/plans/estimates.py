"""Estimate, sample and basket jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import approx, baskets
from tillroll.operators.lines import order_lines
from tillroll.sources.tables import Shop


def approx_distinct_buyers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_buyers_by_day(Shop(spark, data_dir).headers)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return approx.approx_order_value_quantiles(order_lines(shop.headers, shop.items))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_products(Shop(spark, data_dir).items)


def sample_lines_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return approx.sample_lines_by_status(shop.headers, shop.items)


def product_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.product_pair_counts(Shop(spark, data_dir).items)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.frequent_itemsets(Shop(spark, data_dir).items)


def product_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.product_association_rules(Shop(spark, data_dir).items)
