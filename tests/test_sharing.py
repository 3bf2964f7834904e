"""Order documents, shareable copies, reconciliation and restatements against SQL or plain versions."""

import datetime as dt
import hashlib
import hmac
import os
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, rows_of_spark
from tillroll.operators import restatements
from tillroll.plans import landing, reports, sharing
from tillroll.sources.landing import FEEDS, loaded_deliveries
from tillroll.sources.tables import SCHEMAS, Shop

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def low(*values):
    """A sort key with nulls lowest."""
    return [(v is not None, v) if v is not None else (False, 0) for v in values]


@pytest.mark.parametrize(
    "job,sql",
    [
        (reports.revenue_change_drivers, restatements.REVENUE_CHANGE_DRIVERS_SQL),
        (reports.monthly_revenue_restatements, restatements.MONTHLY_REVENUE_RESTATEMENTS_SQL),
    ],
)
def test_matches_sql(spark, data_dir, duck, job, sql):
    assert_matches_sql(job(spark, data_dir), duck, sql)


def test_order_documents(spark, odd_dir):
    shop, out = Shop(spark, odd_dir), tempfile.mkdtemp(prefix="documents-") + "/json"
    heads, lines, events = {}, {}, {}
    for r in shop.headers.where("order_id IS NOT NULL").collect():
        rank = low(r.ingested_at, r.customer_id, r.order_date, r.status)
        heads[r.order_id] = max(heads.get(r.order_id, ([], None)), (rank, r), key=lambda x: x[0])
    for r in shop.items.where("order_item_id IS NOT NULL").collect():
        rank = low(r.ingested_at, r.quantity, r.price, r.order_id, r.product_id)
        lines[r.order_item_id] = max(lines.get(r.order_item_id, ([], None)), (rank, r), key=lambda x: x[0])
    for r in shop.updates.collect():
        events[r.event_id] = r
    of_order, changes = defaultdict(list), defaultdict(list)
    for _, r in sorted(lines.values(), key=lambda x: x[1].order_item_id):
        of_order[r.order_id].append((r.order_item_id, r.product_id, r.quantity, r.price))
    for r in sorted(events.values(), key=lambda r: (r.updated_at, r.event_id)):
        changes[r.order_id].append((r.event_id, r.status, r.updated_at))
    want = []
    for order, (_, r) in heads.items():
        known = [q * p for _, _, q, p in of_order[order] if q is not None and p is not None]
        total = sum(known, Decimal(0)) if known else None
        want.append((order, r.customer_id, r.order_date, r.status, total, of_order[order], changes[order]))
    for _ in range(2):
        got = sharing.order_documents(spark, odd_dir, out)
    assert_same_rows([(*r[:5], list(map(tuple, r[5])), list(map(tuple, r[6]))) for r in rows_of_spark(got)], want)


def test_documents_keep_hostile_text(spark):
    # Made-up order with texts that JSON must escape, and a time with microseconds.
    time = T0 + dt.timedelta(microseconds=123457)
    tables = [("\n\"é🙂\\", "", None, " \r", time)], [(" ", "\n\"é🙂\\", None, None, Decimal("0.10"), time)], [(1, "\n\"é🙂\\", "", time, time)]
    names = ("order_headers", "order_items", "order_updates")
    folder = tempfile.mkdtemp(prefix="hostile-")
    for name, rows in zip(names, tables):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    (row,) = sharing.order_documents(spark, folder, f"{folder}/json").collect()
    assert tuple(row[:5]) == ("\n\"é🙂\\", "", None, " \r", None)
    assert [tuple(x) for x in row.lines] == [(" ", None, None, Decimal("0.10"))]
    assert row.changes[0].status == "" and row.changes[0].updated_at.microsecond == 123457


def test_shareable_copy(spark, odd_dir):
    shop, secret = Shop(spark, odd_dir), b"made up for this test" * 4
    out = tempfile.mkdtemp(prefix="share-")

    def key(customer):
        return None if customer is None else hmac.new(secret, customer.encode(), hashlib.sha256).hexdigest()

    got = sharing.shareable_shop_copy(spark, odd_dir, out, secret)
    assert_same_rows(rows_of_spark(got), [(r[0], key(r[1]), *r[2:]) for r in rows_of_spark(shop.headers)])
    shoppers = spark.read.parquet(f"{out}/shoppers.parquet")
    assert_same_rows(rows_of_spark(shoppers), [(key(r[0]), *r[3:]) for r in rows_of_spark(shop.shoppers)])
    other = sharing.shareable_shop_copy(spark, odd_dir, out + "/other")
    assert not {r.customer_key for r in got.collect()} & {r.customer_key for r in other.collect()} - {None}
    assert sorted(f for f in os.listdir(out) if f != "other") == [f"{t}.parquet" for t in ("order_headers", "order_items", "products", "shoppers")]


def test_reconciliation(spark, data_dir):
    shop, want = Shop(spark, data_dir), []
    for feed, table in (("customers", shop.shoppers), ("orders", shop.headers), ("order_items", shop.items)):
        names = [name for name, _ in FEEDS[feed]]
        stored = defaultdict(list)
        for r in table.collect():
            stored[r[names[0]]].append(r)
        for r in loaded_deliveries(shop.landing, feed).where("reason IS NULL").collect():
            if r[names[0]] is None:
                continue
            if r[names[0]] not in stored:
                want.append((r.source_file, r.line_no, feed, "missing", names[0], r[names[0]]))
                continue
            for name in names[1:]:
                if all(row[name] != r[name] for row in stored[r[names[0]]]):
                    value = None if r[name] is None else str(r[name])
                    want.append((r.source_file, r.line_no, feed, "differs", name, value))
    assert want
    assert_same_rows(rows_of_spark(landing.reconcile_landing_records(spark, data_dir, tempfile.mkdtemp(prefix="rec-") + "/x")), want)
