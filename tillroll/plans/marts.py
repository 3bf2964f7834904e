"""The final jobs: clean the inputs, build and write the order and customer marts.

Each job takes the folder of raw tables and an output folder (by default one
below the cluster's shared folder) and returns its result read back from what
it wrote, so the caller's action does not recompute the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import any_null
from tillroll.operators.cleaning import CLEAN_KEYS, clean, clean_shop
from tillroll.operators.marts import customer_mart, order_mart, top_customers
from tillroll.operators.outlook import customer_lifetime_value as lifetime_value
from tillroll.plans import publish
from tillroll.session import output_dir
from tillroll.sources.files import write_parquet
from tillroll.sources.tables import Shop

CLEAN_REPORT_SCHEMA = (
    "table_name string, rows_in bigint, null_key_rows bigint, duplicate_rows bigint, rows_out bigint"
)


def clean_tables(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean shoppers, orders and lines, write them as Parquet, and report what each step removed.

    Input and null-key rows come from one small aggregation over the raw table
    (only the key columns are read), output rows from the written files.
    """
    out = out or output_dir(spark, "clean_tables", data_dir)
    shop = Shop(spark, data_dir)
    rows = []
    for name, keys in CLEAN_KEYS.items():
        raw = shop.table(name)
        counts = raw.agg(
            F.count(F.lit(1)).alias("rows_in"), F.count_if(any_null(*keys)).alias("null_key_rows")
        ).first()
        write_parquet(clean(raw, keys), f"{out}/{name}")
        rows_out = spark.read.parquet(f"{out}/{name}").count()
        dropped = counts["rows_in"] - counts["null_key_rows"] - rows_out
        rows.append((name, counts["rows_in"], counts["null_key_rows"], dropped, rows_out))
    return spark.createDataFrame(rows, CLEAN_REPORT_SCHEMA)


def _order_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return order_mart(*clean_shop(shop.shoppers, shop.headers, shop.items))


def order_totals(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the order mart as Parquet and return it."""
    out = out or output_dir(spark, "order_totals", data_dir)
    write_parquet(_order_mart(spark, data_dir), f"{out}/order_mart")
    return spark.read.parquet(f"{out}/order_mart")


def build_marts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean, join and aggregate; write the order and customer marts; return the customer mart.

    The customer mart is built from the order mart as written, not from the
    join again.
    """
    out = out or output_dir(spark, "build_marts", data_dir)
    write_parquet(_order_mart(spark, data_dir), f"{out}/order_analytics")
    orders = spark.read.parquet(f"{out}/order_analytics")
    write_parquet(customer_mart(orders), f"{out}/customer_analytics")
    return spark.read.parquet(f"{out}/customer_analytics")


def build_marts_published(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """The marts job with atomic publication; safe to stop at any point and run again.

    Both marts of a run are written to a new version and published together;
    the returned customer mart is the published one.
    """
    base = base or output_dir(spark, "restart_build_marts", data_dir)
    version = publish.new_version()
    orders_path = publish.write_version(_order_mart(spark, data_dir), base, "order_analytics", version)
    orders = spark.read.parquet(orders_path)
    publish.write_version(customer_mart(orders), base, "customer_analytics", version)
    publish.mark_published(spark, base, version, ["order_analytics", "customer_analytics"])
    return publish.read_published(spark, base, "customer_analytics")


def top_customers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the highest spend in the customer mart."""
    return top_customers(customer_mart(_order_mart(spark, data_dir)))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend to date and expected spend of every customer in the order mart."""
    return lifetime_value(_order_mart(spark, data_dir))
