"""Cheap estimates and samples.

Sketch aggregates (HyperLogLog++ for distinct counts, Greenwald-Khanna for
quantiles) merge per-partition summaries of fixed size, so their cost does not
depend on how many rows a group holds and the result does not depend on the
order of rows. Sampling uses a hash of each line, not a random stream, so the
same seed keeps the same lines however the input is split into tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import money
from tillroll.operators.orders import order_values

# Relative standard deviation of the distinct-count sketch; well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error about 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers_by_day(headers: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per order day: exact order rows and an estimate of distinct buying customers."""
    return (
        headers.where(F.col("customer_id").isNotNull())
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.approx_count_distinct("customer_id", rsd).alias("buyers"),
        )
    )


def approx_order_value_quantiles(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per status: number of valued orders and estimates of the 50th, 90th and 99th percentile."""
    values = order_values(lines).where(F.col("order_value").isNotNull())
    q = F.percentile_approx("order_value", [0.5, 0.9, 0.99], accuracy)
    return (
        values.groupBy("status")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select(
            "status",
            "orders",
            money(F.col("q")[0]).alias("p50"),
            money(F.col("q")[1]).alias("p90"),
            money(F.col("q")[2]).alias("p99"),
        )
    )


# Products whose counts the frequent-items sketch keeps; its error is below 0.1% of the lines.
TRACKED_PRODUCTS = 10_000


def approx_top_products(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of the lines with a product, with estimated line counts.

    One aggregation fills a frequent-items sketch of fixed size and counts the
    lines. Estimates are off by less than 0.1% of the lines, and products that
    fall short of the share by no more than that may be returned, too.
    """
    error = 0.001
    most = int(1 / (min_share - error)) + 1
    sketch = F.expr(f"approx_top_k(product_id, {most}, {TRACKED_PRODUCTS})").alias("top")
    found = items.where(F.col("product_id").isNotNull()).agg(sketch, F.count(F.lit(1)).alias("total"))
    rows = found.select("total", F.inline("top")).toDF("total", "product_id", "lines")
    return rows.where(F.col("lines") >= (min_share - error) * F.col("total")).select("product_id", "lines")


SAMPLE_COLUMNS = ["order_id", "customer_id", "order_date", "status", "order_item_id", "product_id", "quantity", "price"]
_HASH_RANGE = 1 << 53


def _with_row_hash(rows: DataFrame, name: str) -> DataFrame:
    """Add ``name``: a number that tells each stored row from all others, equal ones too."""
    known = rows.select("_metadata").schema["_metadata"].dataType.names
    place = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    # Only Parquet files number their rows; from others each row is numbered as it is read.
    return rows.withColumn(name, place if "row_index" in known else F.monotonically_increasing_id())


def sample_lines_by_status(headers: DataFrame, items: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each pair of a line and its header with probability ``fraction``, whatever its status.

    The draw is a 64-bit hash of the seed and of where both rows are stored,
    scaled to [0, 1). So every line, redelivered copies too, is drawn for itself
    as the join delivers it, and the same files give the same sample. Both tables
    must be read from files.
    """
    lines = _with_row_hash(items, "item_row").select("item_row", "order_id", "order_item_id", "product_id", "quantity", "price")
    orders = _with_row_hash(headers, "header_row").select("header_row", "order_id", "customer_id", "order_date", "status")
    draw = F.pmod(F.xxhash64(F.lit(seed), "item_row", "header_row"), F.lit(_HASH_RANGE))
    return lines.join(orders, "order_id").where(draw < F.lit(int(fraction * _HASH_RANGE))).select(*SAMPLE_COLUMNS)
