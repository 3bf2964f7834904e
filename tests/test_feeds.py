import tempfile

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, rows_of_spark
from tillroll.operators import updates
from tillroll.plans import feeds

CASES = [
    (feeds.apply_order_updates, updates.APPLY_ORDER_UPDATES_SQL),
    (feeds.latest_item_versions, updates.LATEST_ITEM_VERSIONS_SQL),
    (feeds.status_transition_counts, updates.STATUS_TRANSITION_COUNTS_SQL),
    (feeds.shipping_lead_time, updates.SHIPPING_LEAD_TIME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, duck, job, sql):
    assert_matches_sql(job(spark, data_dir), duck, sql)


def test_merge_rerun_changes_nothing(spark, sf0001):
    base = tempfile.mkdtemp(prefix="state-")
    first = rows_of_spark(feeds.apply_order_updates(spark, sf0001, base))
    second = rows_of_spark(feeds.apply_order_updates(spark, sf0001, base))
    assert_same_rows(second, first)


def test_transitions_of_one_order_spread_over_partitions(spark):
    import datetime as dt

    from tillroll.operators.updates import status_transition_counts
    from tillroll.sources.tables import SCHEMAS

    # Made-up feed: one order with many events (copies and equal times included) and two small orders.
    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    statuses = ["PLACED", "SHIPPED", "CANCELLED", " shipped", None]
    rows = [(i, "O1", statuses[i % 5], t0 + dt.timedelta(hours=i // 2), t0) for i in range(400)]
    rows += rows[:20]
    rows += [(1000, "O2", "PLACED", t0, t0), (1001, "O2", "SHIPPED", t0, t0), (1002, "O3", "PLACED", t0, t0)]
    df = spark.createDataFrame(rows, SCHEMAS["order_updates"])
    got = rows_of_spark(status_transition_counts(df, partitions=7))
    seen, per_order = set(), {}
    for e in sorted(rows, key=lambda r: (r[1], r[3], r[0])):
        if e[2] is None or e[0] in seen:
            continue
        seen.add(e[0])
        per_order.setdefault(e[1], []).append(e[2])
    counts, orders = {}, {}
    for order, sts in per_order.items():
        prev = None
        for st in sts:
            counts[(prev, st)] = counts.get((prev, st), 0) + 1
            orders.setdefault((prev, st), set()).add(order)
            prev = st
    assert_same_rows(got, [(a, b, c, len(orders[(a, b)])) for (a, b), c in counts.items()])
