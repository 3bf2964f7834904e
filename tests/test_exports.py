import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows, rows_of_duck, rows_of_spark
from tillroll.operators import products
from tillroll.operators.windows import CUSTOMER_WINDOW_REPORT_SQL
from tillroll.plans import exports


def test_customer_window_report(spark, data_dir, duck):
    got = exports.customer_window_report(spark, data_dir)
    cols, expected = rows_of_duck(duck, CUSTOMER_WINDOW_REPORT_SQL)
    assert got.columns == cols
    actual = rows_of_spark(got)
    # Rows equal in every output column may swap ranks, so ranks and running
    # spends are compared separately, each against the same rows.
    assert_same_rows([r[:6] for r in actual], [r[:6] for r in expected])
    assert_same_rows([r[:5] + r[6:] for r in actual], [r[:5] + r[6:] for r in expected])


def test_customer_window_report_survives_repartitioning(spark, sf001):
    from tillroll.operators.lines import order_lines
    from tillroll.operators.windows import customer_window_report
    from tillroll.sources.tables import Shop

    shop = Shop(spark, sf001)
    lines = order_lines(shop.headers, shop.items)
    a = customer_window_report(lines).select("order_item_id", "order_id", "order_rank", "running_spend")
    b = customer_window_report(lines.repartition(13, "order_item_id"), partitions=29).select(
        "order_item_id", "order_id", "order_rank", "running_spend"
    )
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_product_insights_report(spark, data_dir, duck):
    assert_matches_sql(exports.product_insights_report(spark, data_dir), duck, products.PRODUCT_INSIGHTS_REPORT_SQL)


def test_export_round_trip(spark, data_dir):
    out = tempfile.mkdtemp(prefix="export-")
    report = exports.export_order_lines(spark, data_dir, out)
    rows = {r["dataset"]: r for r in report.collect()}
    assert set(rows) == {"csv", "parquet", "csv_by_status"}
    assert all(r["files"] > 0 and r["bytes"] > 0 for r in rows.values())
    copies = exports.read_export(spark, out)
    truth = copies["parquet"]
    for name in ("csv", "csv_by_status"):
        back = copies[name]
        assert back.exceptAll(truth).count() == 0, name
        assert truth.exceptAll(back).count() == 0, name
    statuses = truth.select("status").distinct().count()
    folders = [d for d in os.listdir(f"{out}/csv_by_status") if d.startswith("status=")]
    assert len(folders) == statuses
    # A second export replaces the first completely.
    lines = truth.count()
    exports.export_order_lines(spark, data_dir, out)
    again = exports.read_export(spark, out)
    assert again["csv"].count() == lines
    assert again["csv_by_status"].count() == lines


def test_partition_pruning_on_status(spark, sf001):
    out = tempfile.mkdtemp(prefix="export-")
    exports.export_order_lines(spark, sf001, out)
    by_status = exports.read_export(spark, out)["csv_by_status"].where(F.col("status") == "SHIPPED")
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    plan = by_status._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "SHIPPED" in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]


def test_customer_window_report_splits_one_customer_over_partitions(spark):
    from tillroll.operators.windows import customer_window_report

    # Made-up lines: one customer with many lines (some sharing a day, some
    # without revenue or date) next to a few small customers.
    rows = [("C0", f"O{i // 3:04d}", f"I{i:05d}", None if i % 97 == 0 else f"2025-{1 + i % 12:02d}-{1 + i % 28:02d}",
             None if i % 11 == 0 else i % 50) for i in range(600)]
    rows += [("C1", "O9", "I9", "2025-03-01", 5), (None, "O8", "I8", None, None), ("C2", "O7", None, "2025-01-01", 3)]
    df = spark.createDataFrame(rows, "customer_id string, order_id string, order_item_id string, order_date string, "
                                     "revenue int").selectExpr(
        "customer_id", "order_id", "order_item_id", "CAST(order_date AS DATE) AS order_date",
        "CAST(revenue AS DECIMAL(23,2)) AS revenue")
    got = {(r["order_item_id"], r["customer_id"]): r for r in customer_window_report(df, partitions=16).collect()}
    by_customer = {}
    for r in df.collect():
        by_customer.setdefault(r["customer_id"], []).append(r)
    for cust, items in by_customer.items():
        def key(r):
            return (r["order_date"] is not None, r["order_date"] or 0, r["order_id"],
                    r["order_item_id"] is not None, r["order_item_id"] or "",
                    r["revenue"] is not None, r["revenue"] or 0)
        items.sort(key=key)
        total, seen_priced = 0, False
        for pos, r in enumerate(items, start=1):
            if r["revenue"] is not None:
                total += r["revenue"]
                seen_priced = True
            out = got[(r["order_item_id"], cust)]
            assert out["order_rank"] == len(items) - pos + 1
            assert out["running_spend"] == (total if seen_priced else None)
