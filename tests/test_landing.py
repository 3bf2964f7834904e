import datetime as dt

import pytest

from tests.compare import assert_same_rows, rows_of_spark
from tests.plain_csv_reader import FEEDS, parse_rows
from tillroll.plans import landing as jobs
from tillroll.sources import landing as ld
from tillroll.sources.tables import LANDING_CSV_SCHEMA


def _plain_read(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/landing_csv.parquet").select(
        "source_file", "line_no", "line", "received_at"
    ).collect()
    return parse_rows([tuple(r) for r in rows])


@pytest.mark.parametrize("feed", list(FEEDS))
def test_parse_matches_plain_read(spark, data_dir, feed):
    parsed, _ = _plain_read(spark, data_dir)
    expected = [
        (sf, no, *[v[n] for n, _ in FEEDS[feed]])
        for f, sf, rec, no, line, reason, v, redelivery in parsed
        if f == feed and reason is None and not redelivery
    ]
    job = {"orders": jobs.parse_landing_orders, "order_items": jobs.parse_landing_order_items,
           "customers": jobs.parse_landing_customers}[feed]
    assert_same_rows(rows_of_spark(job(spark, data_dir)), expected)


def test_quarantine_matches_plain_read(spark, data_dir):
    parsed, _ = _plain_read(spark, data_dir)
    expected = [(sf, no, f, reason, line) for f, sf, rec, no, line, reason, v, red in parsed if reason and not red]
    assert_same_rows(rows_of_spark(jobs.landing_quarantine(spark, data_dir)), expected)


def test_audit_matches_plain_read(spark, data_dir):
    _, audit = _plain_read(spark, data_dir)
    assert_same_rows(rows_of_spark(jobs.landing_file_audit(spark, data_dir)), audit)


def test_edge_lines(spark):
    # Made-up landing lines covering quoting, padding, headers and bad values.
    t = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    f = "landing/orders/2025-03-01/orders-1.csv"
    g = "landing/order_items/2025-03-01/order_items-1.csv"
    rows = [
        (f, 1, "﻿customer_id,order_id,order_date,status,coupon_code\r", t),
        (f, 2, 'C1,O1,2025-01-02," SHIPPED ",X\r', t),
        (f, 3, '  C2 , O2 ,2025-01-03,"say ""hi""",\r', t),
        (f, 4, "C3,O3,2025-02-30,PLACED,\r", t),
        (f, 5, "C4,O4,03/04/2025,PLACED,\r", t),
        (f, 6, 'C5,O5,2025-01-05,"unclosed,\r', t),
        (f, 7, "   \r", t),
        (f, 8, "customer_id,order_id,order_date,status,coupon_code\r", t),
        (f, 9, "C6,O6,,,\r", t),
        (f, 10, "C7,O7,2025-01-07\r", t),
        (g, 1, "order_item_id,order_id,product_id,quantity,price", t),
        (g, 2, "I1,O1,P1,+3,12.5", t),
        (g, 3, 'I2,O1,P1,2,"12,50"', t),
        (g, 4, "I3,O1,P1,two,1.00", t),
        (g, 5, "I4,O1,P1,99999999999,1.00", t),
        (g, 6, "I5,O1,P1,1,1.005", t),
        (g, 7, "I6,O1,P1,-1,0", t),
    ]
    landing = spark.createDataFrame(rows, LANDING_CSV_SCHEMA)
    orders = {r["line_no"]: r for r in ld.parse_landing(landing, "orders").collect()}
    assert set(orders) == {2, 3, 9}
    assert orders[2]["status"] == " SHIPPED " and orders[2]["customer_id"] == "C1"
    assert orders[3]["customer_id"] == "C2" and orders[3]["status"] == 'say "hi"'
    assert orders[9]["order_date"] is None and orders[9]["status"] is None
    reasons = {
        r["line_no"]: r["reason"] for r in ld.landing_quarantine(landing).collect() if r["feed"] == "orders"
    }
    assert reasons == {4: "bad_value", 5: "bad_value", 6: "field_count", 10: "field_count"}
    items = {r["line_no"]: r for r in ld.parse_landing(landing, "order_items").collect()}
    assert set(items) == {2, 7}
    assert items[2]["quantity"] == 3 and str(items[2]["price"]) == "12.50"
    audit = {r["source_file"]: r for r in ld.landing_file_audit(landing).collect()}
    assert audit[f]["header_matches"] is False and audit[f]["data_lines"] == 7
    assert audit[g]["header_matches"] is True and audit[g]["accepted"] == 2 and audit[g]["rejected"] == 4


def _nulls_low(v):
    return (0, None) if v is None else (1, v)


def test_upsert_landing_orders_matches_plain_read(spark, data_dir):
    import tempfile

    parsed, _ = _plain_read(spark, data_dir)
    heads = spark.read.parquet(f"{data_dir}/order_headers.parquet").collect()
    candidates = [
        (r["order_id"], r["customer_id"], r["order_date"], r["status"], r["ingested_at"], "table", None)
        for r in heads
        if r["order_id"] is not None
    ]
    candidates += [
        (v["order_id"], v["customer_id"], v["order_date"], v["status"], rec, "landing", no)
        for f, sf, rec, no, line, reason, v, red in parsed
        if f == "orders" and reason is None and not red and v["order_id"] is not None
    ]
    best = {}
    for c in candidates:
        key = (c[4], c[5] == "landing", _nulls_low(c[6]), _nulls_low(c[1]), _nulls_low(c[2]), _nulls_low(c[3]))
        if c[0] not in best or key > best[c[0]][0]:
            best[c[0]] = (key, c[:6])
    expected = [v for _, v in best.values()]
    base = tempfile.mkdtemp(prefix="upsert-")
    got = rows_of_spark(jobs.upsert_landing_orders(spark, data_dir, base))
    assert_same_rows(got, expected)
    again = rows_of_spark(jobs.upsert_landing_orders(spark, data_dir, base))
    assert_same_rows(again, expected)


def test_parsing_is_spread_over_all_cores(spark):
    # Made-up lines: few bytes, which the join's shuffle would leave to a single task.
    cores = spark.sparkContext.defaultParallelism
    lines = spark.range(1, 1001).selectExpr(
        "concat('landing/customers/2025-01-01/', id % 5, '.csv') AS source_file", "id AS line_no",
        "'C1,A,a@example.com,UK,2025-01-01' AS line", "timestamp'2025-01-02' AS received_at",
    )
    parsed = ld.parse_feed(lines.repartition(2 * cores).hint("merge"), "customers")
    assert parsed.rdd.getNumPartitions() >= cores
