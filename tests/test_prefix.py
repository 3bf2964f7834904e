"""Histories, running totals and intervals against SQL, and with keys spread over many ranges."""

import datetime as dt
import random
import statistics

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, rows_of_spark
from tillroll.operators import assortment, history
from tillroll.plans import feeds, reports
from tillroll.sources.tables import SCHEMAS

CASES = [
    (feeds.order_status_history, history.ORDER_STATUS_HISTORY_SQL),
    (reports.line_status_at_load, history.LINE_STATUS_AT_LOAD_SQL),
    (reports.product_abc_classes, assortment.PRODUCT_ABC_CLASSES_SQL),
    (reports.repeat_order_intervals_by_category, assortment.REPEAT_ORDER_INTERVALS_SQL),
]
T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, duck, job, sql):
    assert_matches_sql(job(spark, data_dir), duck, sql)


@pytest.fixture(scope="module")
def events():
    """Made-up feed: one order with hundreds of events, many at equal moments, and a few small orders."""
    rng = random.Random(7)
    statuses = ["PLACED", " placed", "SHIPPED", "Cancelled ", None]
    rows = [(i, "O1", rng.choice(statuses), T0 + dt.timedelta(hours=rng.randrange(150)), T0) for i in range(400)]
    rows += [(1000 + i, f"O{i % 3 + 2}", rng.choice(statuses), T0 + dt.timedelta(hours=i), T0) for i in range(12)]
    return rows + rows[:30]


def latest(events):
    """Per order and moment the status that counts."""
    found = {}
    for event_id, order, status, at, _ in sorted(events, key=lambda e: e[0]):
        if status is not None:
            found.setdefault(order, {})[at] = status
    return found


def test_periods_of_an_order_in_many_ranges(spark, events):
    want = []
    for order, moments in latest(events).items():
        periods = []
        for at, status in sorted(moments.items()):
            status = status.strip().upper()
            if not periods or periods[-1][0] != status:
                periods.append((status, at))
        ends = [at for _, at in periods[1:]] + [None]
        want += [(order, status, at, end) for (status, at), end in zip(periods, ends)]
    got = history.order_status_history(spark.createDataFrame(events, SCHEMAS["order_updates"]), partitions=13)
    assert_same_rows(rows_of_spark(got), want)


def test_status_at_load_of_an_order_in_many_ranges(spark, events):
    lines = [(f"I{i}", f"O{i % 6}" if i % 3 else "O1", "P", i, None, T0 + dt.timedelta(minutes=30 * i - 60)) for i in range(300)]
    lines += [("I", None, "P", 1, None, T0), *lines[:5]]
    want = []
    for line in lines:
        before = [(at, status) for at, status in latest(events).get(line[1], {}).items() if at <= line[5]]
        at, status = max(before, default=(None, None))
        want.append((*line, status, at))
    tables = spark.createDataFrame(lines, SCHEMAS["order_items"]), spark.createDataFrame(events, SCHEMAS["order_updates"])
    assert_same_rows(rows_of_spark(history.line_status_at_load(*tables, partitions=13)), want)


def test_abc_limits_are_exact(spark):
    # Made-up revenues: the first product holds exactly 80%, the first two exactly 95%, two are tied.
    revenue = {"P1": 80, "P2": 15, "P3": 2, "P4": 2, "P5": 1, "P6": 0, "P7": -5, "P8": None}
    products = spark.createDataFrame([(p, None, None, None) for p in [*revenue, "P1"]], SCHEMAS["products"])
    items = [("I", "O", p, r, 1, T0) for p, r in revenue.items()]
    items = spark.createDataFrame(items, "order_item_id string, order_id string, product_id string, quantity int, price int, ingested_at timestamp")
    items = items.selectExpr("* EXCEPT (price)", "CAST(price AS decimal(12,2)) AS price")
    got = {r.product_id: (r["class"], round(r.cumulative_share, 9)) for r in assortment.product_abc_classes(products, items, 5).collect()}
    shares = {"P1": 0.8, "P2": 0.95, "P3": 0.97, "P4": 0.99, "P5": 1, "P6": 1, "P7": 1, "P8": 1}
    assert got == {p: ("A" if p == "P1" else "B" if p == "P2" else "C", share) for p, share in shares.items()}
    none = assortment.product_abc_classes(products, items.where("false"))
    assert {(r["class"], r.cumulative_share, str(r.revenue)) for r in none.collect()} == {("C", None, "0.00")}


@pytest.mark.parametrize("days", [[0, 3, 4], [0, 3, 4, 14], [0, 1]])
def test_median_of_odd_and_even_counts(spark, days):
    dates = [dt.date(2025, 1, 1) + dt.timedelta(days=d) for d in days]
    headers = spark.createDataFrame([(f"O{i}", "C", date, None, T0) for i, date in enumerate(dates)], SCHEMAS["order_headers"])
    items = spark.createDataFrame([(None, f"O{i}", "P", None, None, T0) for i in range(len(days))] * 2, SCHEMAS["order_items"])
    products = spark.createDataFrame([("P", None, " Toys", None), ("P", None, "toys", None)], SCHEMAS["products"])
    gaps = [b - a for a, b in zip(days, days[1:])]
    got = rows_of_spark(assortment.repeat_order_intervals(products, headers, items))
    assert got == [("toys", 1, len(gaps), statistics.median(gaps))]
