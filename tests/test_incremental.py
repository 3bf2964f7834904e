import tempfile

from tests.compare import assert_matches_sql, assert_same_rows, rows_of_spark
from tests.test_keyed import data_files
from tillroll.operators import marts, orders
from tillroll.plans import incremental, keyed


def test_incremental_marts_equal_full_rebuild(spark, data_dir, duck):
    base = tempfile.mkdtemp(prefix="inc-")
    order_mart = incremental.incremental_order_mart(spark, data_dir, base)
    assert_matches_sql(order_mart, duck, marts.ORDER_TOTALS_SQL)
    customers = incremental.incremental_customer_mart(spark, data_dir, base)
    assert_matches_sql(customers, duck, marts.CUSTOMER_MART_SQL)
    # Applying the same later load again changes nothing.
    before = rows_of_spark(customers)
    incremental.apply_to_both(spark, data_dir, base)
    assert_same_rows(rows_of_spark(incremental.read_customers(spark, base)), before)


def test_rewrite_late_partitions(spark, data_dir, duck):
    base = tempfile.mkdtemp(prefix="late-")
    assert_matches_sql(incremental.rewrite_late_partitions(spark, data_dir, base), duck,
                       orders.REWRITE_LATE_PARTITIONS_SQL)


def _files_by_partition(root):
    import os

    out = {}
    for d in sorted(os.listdir(root)):
        if "=" in d:
            folder = os.path.join(root, d)
            out[d] = sorted((f, os.stat(os.path.join(folder, f)).st_mtime_ns) for f in os.listdir(folder))
    return out


def test_only_touched_days_are_rewritten(spark, sf001):
    from pyspark.sql import functions as F

    base = tempfile.mkdtemp(prefix="late-")
    path = f"{base}/lines"
    incremental.store_lines_before(spark, sf001, path)
    before = _files_by_partition(path)
    incremental.rewrite_touched_days(spark, sf001, path)
    after = _files_by_partition(path)
    stored = spark.read.parquet(path)
    late_days = {
        f"order_date={r[0] if r[0] is not None else '__HIVE_DEFAULT_PARTITION__'}"
        for r in stored.where(F.col("ingested_at") >= F.lit("2025-12-01").cast("timestamp"))
        .select("order_date").distinct().collect()
    }
    assert late_days
    for part, files in before.items():
        if part not in late_days:
            assert after[part] == files, part
    for part in late_days & before.keys():
        assert after[part] != before[part], part


def test_a_later_load_stores_only_changed_orders(spark, sf001):
    base = tempfile.mkdtemp(prefix="inc-")
    path = f"{base}/order_mart"
    incremental.first_orders(spark, sf001, base)
    before = data_files(path)
    incremental.apply_to_orders(spark, sf001, base)
    after = data_files(path)
    assert before.items() <= after.items()
    added = spark.read.parquet(f"{path}/{keyed.current_parts(spark, path)[-1].folder}").select("order_id").distinct()
    assert_same_rows(rows_of_spark(added), rows_of_spark(incremental.changed_orders(spark, sf001)))
