"""Read-only report jobs: each reads the raw tables of a data folder and
returns the report as a DataFrame, leaving the action to the caller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import assortment
from tillroll.operators import customers as c
from tillroll.operators import history
from tillroll.operators import orders as o
from tillroll.operators import outlook
from tillroll.operators import products as p
from tillroll.operators import profiling
from tillroll.operators import quality as q
from tillroll.operators import restatements
from tillroll.operators import windows as w
from tillroll.operators.cleaning import clean_shop
from tillroll.operators.lines import customer_lines, order_lines, product_sales
from tillroll.session import output_dir, shared_dir
from tillroll.sources.files import write_parquet
from tillroll.sources.tables import Shop


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return order_lines(shop.headers, shop.items)


def revenue_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return o.revenue_by_status(_lines(spark, data_dir))


def order_value_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return o.order_value_by_status(_lines(spark, data_dir))


def order_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return o.order_value_outliers(_lines(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return o.daily_revenue(_lines(spark, data_dir))


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return o.basket_size_histogram(Shop(spark, data_dir).items)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return o.late_arrival_report(_lines(spark, data_dir))


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    return c.customer_360(Shop(spark, data_dir).shoppers, _lines(spark, data_dir))


def latest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return c.latest_order(_lines(spark, data_dir))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return c.revenue_by_country(Shop(spark, data_dir).shoppers, _lines(spark, data_dir))


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return c.repeat_purchase_rate(shop.shoppers, shop.headers)


def signup_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return c.signup_cohort_activity(shop.shoppers, shop.headers)


def days_between_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return c.days_between_orders(Shop(spark, data_dir).headers)


def first_order_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return c.first_order_per_customer(shop.shoppers, shop.headers)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    metrics = c.rfm_metrics(_lines(spark, data_dir)).checkpoint()
    return c.rfm_scores(metrics)


def product_insights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return p.product_insights_report(shop.products, shop.items)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return p.top_products_per_category(shop.products, shop.items)


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.monthly_category_revenue(Shop(spark, data_dir).products, _lines(spark, data_dir))


def cancellation_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.cancellation_rate_by_category(Shop(spark, data_dir).products, _lines(spark, data_dir))


def category_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.category_status_rollup(Shop(spark, data_dir).products, _lines(spark, data_dir))


def weekly_category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.weekly_category_pivot(Shop(spark, data_dir).products, _lines(spark, data_dir))


def price_deviation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return p.price_deviation_report(shop.products, shop.items)


def product_sales_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.product_sales_span(_lines(spark, data_dir))


def category_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.category_revenue_trend(Shop(spark, data_dir).products, _lines(spark, data_dir))


def join_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    cleaned = clean_shop(shop.shoppers, shop.headers, shop.items)
    return q.join_counts(shop.shoppers, shop.products, shop.headers, shop.items, cleaned)


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return q.referential_integrity_report(shop.shoppers, shop.products, shop.headers, shop.items, shop.updates)


def conflicting_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return q.conflicting_key_report({name: shop.table(name) for name in q.NATURAL_KEYS})


def hot_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return q.hot_key_report({"order_items": shop.items, "order_headers": shop.headers})


def ingest_validation_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Profile the four raw tables and write the report as a Parquet table."""
    shop = Shop(spark, data_dir)
    out = out or output_dir(spark, "ingest_validation_report", data_dir)
    report = profiling.ingest_validation_report({n: shop.table(n) for n in profiling.PROFILED_TABLES})
    write_parquet(report.coalesce(1), out)
    return spark.read.parquet(out)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return profiling.row_counts({n: shop.table(n) for n in profiling.PROFILED_TABLES})


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return profiling.null_profile({n: shop.table(n) for n in profiling.PROFILED_TABLES})


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return p.unsold_products(shop.products, shop.items)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return p.top_products_report(shop.products, shop.items)


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return p.category_revenue_report(shop.products, shop.items)


def order_recency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return w.order_recency_rank(_lines(spark, data_dir))


def running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return w.running_spend(_lines(spark, data_dir))


def order_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (line, header) pair with the line's revenue."""
    return _lines(spark, data_dir)


def customer_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines joined to the shoppers who placed them."""
    shop = Shop(spark, data_dir)
    return customer_lines(shop.shoppers, shop.headers, shop.items).select(
        "customer_id", "order_id", "order_date", "status", "order_item_id", "product_id", "quantity", "price",
        "ingested_at", "revenue", "name", "email", "country", "signup_date",
    )


def product_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines joined to the catalogue, with the catalogue price as ``list_price``."""
    shop = Shop(spark, data_dir)
    return product_sales(shop.products, shop.items).select(
        "product_id", "order_item_id", "order_id", "quantity", "price", "ingested_at", "revenue",
        "product_name", "category", "list_price",
    )


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return p.product_revenue_report(shop.products, shop.items)


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return profiling.summary_stats({n: shop.table(n) for n in profiling.PROFILED_TABLES})


def line_status_at_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with its order's status when the line was loaded."""
    shop = Shop(spark, data_dir)
    return history.line_status_at_load(shop.items, shop.updates)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return assortment.product_abc_classes(shop.products, shop.items)


def repeat_order_intervals_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return assortment.repeat_order_intervals(shop.products, shop.headers, shop.items)


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return outlook.product_demand_forecast(shop.products, shop.headers, shop.items)


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return restatements.revenue_change_drivers(_lines(spark, data_dir))


def monthly_revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return restatements.monthly_revenue_restatements(shop.headers, shop.items)
