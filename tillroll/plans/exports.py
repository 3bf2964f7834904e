"""Jobs that write their results: the phase reports, the order-line export and the sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import clean_shop
from tillroll.operators.lines import order_lines
from tillroll.operators.products import product_insights_sections
from tillroll.operators.sales import sales_table
from tillroll.operators.windows import customer_window_report as window_report
from tillroll.session import output_dir
from tillroll.sources.files import read_csv, read_partitioned, storage_footprint, write_csv, write_parquet, write_partitioned
from tillroll.sources.tables import SCHEMAS, Shop

EXPORT_COLUMNS = [
    "order_id",
    "customer_id",
    "order_date",
    "status",
    "order_item_id",
    "product_id",
    "quantity",
    "price",
    "revenue",
]
EXPORT_SCHEMA = (
    "order_id string, customer_id string, order_date date, status string, order_item_id string, "
    "product_id string, quantity int, price decimal(12,2), revenue decimal(23,2)"
)
EXPORT_SCHEMA_BY_STATUS = (
    "order_id string, customer_id string, order_date date, order_item_id string, "
    "product_id string, quantity int, price decimal(12,2), revenue decimal(23,2), status string"
)


def export_paths(out: str) -> dict[str, str]:
    return {"csv": f"{out}/csv", "parquet": f"{out}/parquet", "csv_by_status": f"{out}/csv_by_status"}


def export_order_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the order lines as CSV, Parquet and CSV per status; report files and bytes of each.

    The join runs once: the Parquet copy is written first and both CSV copies
    are written from it. Every copy is overwritten as a whole.
    """
    out = out or output_dir(spark, "export_order_lines", data_dir)
    paths = export_paths(out)
    shop = Shop(spark, data_dir)
    write_parquet(order_lines(shop.headers, shop.items).select(*EXPORT_COLUMNS), paths["parquet"])
    written = spark.read.parquet(paths["parquet"])
    write_csv(written, paths["csv"])
    write_partitioned(written, paths["csv_by_status"], "status", "csv")
    return storage_footprint(spark, paths)


def read_export(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The three copies of an export, read back in the export's column order."""
    paths = export_paths(out)
    by_status = read_partitioned(spark, paths["csv_by_status"], EXPORT_SCHEMA_BY_STATUS, "status")
    return {
        "csv": read_csv(spark, paths["csv"], EXPORT_SCHEMA),
        "parquet": spark.read.parquet(paths["parquet"]),
        "csv_by_status": by_status.select(*EXPORT_COLUMNS),
    }


def customer_window_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rank and running spend of every line, written as Parquet and returned."""
    out = out or output_dir(spark, "customer_window_report", data_dir)
    shop = Shop(spark, data_dir)
    write_parquet(window_report(order_lines(shop.headers, shop.items)), out)
    return spark.read.parquet(out)


def product_insights_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Best sellers, category revenue and unsold products, each written as its own output."""
    out = out or output_dir(spark, "product_insights_report", data_dir)
    shop = Shop(spark, data_dir)
    sections = product_insights_sections(shop.products, shop.items)
    for name, df in sections.items():
        write_parquet(df, f"{out}/{name}")
    back = [spark.read.parquet(f"{out}/{name}") for name in sections]
    return back[0].unionByName(back[1]).unionByName(back[2])


def sales_table_from_csv(spark: SparkSession, csv_dir: str, out: str | None = None) -> DataFrame:
    """Load the shop tables from the CSV folders ``<csv_dir>/<table>.csv``, clean and join them, and write one table.

    Replaces an earlier sales table under ``out``.
    """
    out = out or output_dir(spark, "sales_table_from_csv", csv_dir)
    names = ("shoppers", "products", "order_headers", "order_items")
    shoppers, products, headers, items = (read_csv(spark, f"{csv_dir}/{name}.csv", SCHEMAS[name]) for name in names)
    shoppers, headers, items = clean_shop(shoppers, headers, items)
    write_parquet(sales_table(shoppers, products, headers, items), out)
    return spark.read.parquet(out)
