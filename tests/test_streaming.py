import os
import tempfile

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, rows_of_spark
from tests.stream_staging import deliver, stage
from tillroll.operators import orders
from tillroll.plans import landing as landing_jobs
from tillroll.sources.tables import Shop
from tillroll.streaming import jobs

CUSTOMER_SPEND_SQL = f"""
WITH {orders.LINES_CTE}
SELECT customer_id, SUM(revenue) AS spend, COUNT(*) AS lines, MAX(order_date) AS last_order_date
FROM lines GROUP BY customer_id
"""

DEDUP_SQL = """
WITH r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_item_id
                               ORDER BY ingested_at, quantity NULLS FIRST, price NULLS FIRST,
                                        order_id NULLS FIRST, product_id NULLS FIRST) AS rn
  FROM order_items WHERE order_item_id IS NOT NULL)
SELECT order_item_id, order_id, product_id, quantity, price, ingested_at FROM r WHERE rn = 1
UNION ALL
SELECT order_item_id, order_id, product_id, quantity, price, ingested_at FROM order_items WHERE order_item_id IS NULL
"""

STATUS_STATE_SQL = """
WITH ev AS (SELECT DISTINCT event_id, order_id, status, updated_at FROM order_updates WHERE status IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at DESC, event_id DESC) AS rn,
             COUNT(*) OVER (PARTITION BY order_id) AS events FROM ev)
SELECT order_id, status, updated_at, events FROM r WHERE rn = 1
"""

HOURLY_SQL = """
WITH ev AS (SELECT DISTINCT event_id, status, updated_at, received_at FROM order_updates),
w AS (SELECT event_id, status, date_trunc('hour', updated_at) AS window_start, received_at FROM ev)
SELECT window_start, status, COUNT(DISTINCT event_id) AS events FROM w
WHERE received_at <= window_start + INTERVAL 49 HOUR
GROUP BY window_start, status
"""

LATE_CUTOFF_SQL = f"""
WITH {orders.LINES_CTE},
f AS (SELECT order_date, revenue,
             ingested_at <= CAST(order_date + INTERVAL 8 DAY AS TIMESTAMP) AT TIME ZONE 'UTC' AS on_time
      FROM lines WHERE order_date IS NOT NULL)
SELECT order_date, SUM(revenue) FILTER (WHERE on_time) AS revenue,
       COUNT(*) FILTER (WHERE on_time) AS lines, COUNT(*) FILTER (WHERE NOT on_time) AS late_lines
FROM f GROUP BY order_date
"""


def _run(queries):
    for q in queries if isinstance(queries, tuple) else (queries,):
        q.awaitTermination()


def _replayed(spark, table_df, order_col, start_fn):
    """Deliver the table in chunks by time and start the job again after each."""
    work = tempfile.mkdtemp(prefix="stream-")
    src, out, ckpt = f"{work}/src", f"{work}/out", f"{work}/ckpt"
    for chunk in stage(table_df, order_col, f"{work}/staged", chunks=4):
        deliver(spark, chunk, src)
        _run(start_fn(src, out, ckpt))
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def small_dir(request):
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def small_duck(small_dir):
    from tests.conftest import duck_for

    return duck_for(small_dir)


def test_stream_revenue_by_status(spark, small_dir, small_duck):
    shop = Shop(spark, small_dir)
    out = _replayed(
        spark, shop.items, "ingested_at",
        lambda src, o, c: jobs.start_revenue_by_status(jobs.read_stream(spark, f"{src}/*/*.parquet", "order_items", 1000), shop.headers, o, c),
    )
    assert_matches_sql(jobs.read_revenue_by_status(spark, out), small_duck, orders.REVENUE_BY_STATUS_SQL)


def test_stream_customer_spend(spark, small_dir, small_duck):
    shop = Shop(spark, small_dir)
    out = _replayed(
        spark, shop.items, "ingested_at",
        lambda src, o, c: jobs.start_customer_spend(jobs.read_stream(spark, f"{src}/*/*.parquet", "order_items", 1000), shop.headers, o, c),
    )
    assert_matches_sql(jobs.read_customer_spend(spark, out), small_duck, CUSTOMER_SPEND_SQL)


def test_stream_dedup_order_items(spark, small_dir, small_duck):
    shop = Shop(spark, small_dir)
    out = _replayed(
        spark, shop.items, "ingested_at",
        lambda src, o, c: jobs.start_dedup_order_items(jobs.read_stream(spark, f"{src}/*/*.parquet", "order_items", 1000), o, c),
    )
    assert_matches_sql(jobs.read_dedup_order_items(spark, out), small_duck, DEDUP_SQL)
    # Each batch is worked out and written once: the passed lines are the memory of their ids.
    assert os.listdir(out) == ["lines"]


def test_stream_order_status_state(spark, small_dir, small_duck):
    shop = Shop(spark, small_dir)
    out = _replayed(
        spark, shop.updates, "received_at",
        lambda src, o, c: jobs.start_order_status_state(jobs.read_stream(spark, f"{src}/*/*.parquet", "order_updates", 1000), o, c),
    )
    assert_matches_sql(jobs.read_order_status_state(spark, out), small_duck, STATUS_STATE_SQL)


def test_stream_hourly_status_changes(spark, small_dir, small_duck):
    shop = Shop(spark, small_dir)
    out = _replayed(
        spark, shop.updates, "received_at",
        lambda src, o, c: jobs.start_hourly_status_changes(jobs.read_stream(spark, f"{src}/*/*.parquet", "order_updates", 1000), o, c),
    )
    assert_matches_sql(jobs.read_hourly_status_changes(spark, out), small_duck, HOURLY_SQL)
    # Windows emitted as final carry their final counts, each exactly once.
    final = rows_of_spark(jobs.read_final_hours(spark, out))
    assert final and len({(r[0], r[1]) for r in final}) == len(final)
    current = {(r[0], r[1]): r[2] for r in rows_of_spark(jobs.read_hourly_status_changes(spark, out))}
    assert all(current[(r[0], r[1])] == r[2] for r in final)


def test_hourly_status_changes_count_once_whatever_other_events_say(spark, tmp_path):
    """Neither restarts, copies nor an event stamped in the future change what is counted, and no state is kept."""
    # Events made up for this test: id, status, update time, time of receipt.
    deliveries = [
        [(9, "LATE", "2025-01-01 00:10:00", "2025-01-05 00:00:00")],
        [
            (1, "PLACED", "2025-01-05 10:10:00", "2025-01-05 10:20:00"),
            (2, "PLACED", "2025-02-20 10:00:00", "2025-01-05 10:30:00"),
        ],
        [
            (1, "PLACED", "2025-01-05 10:10:00", "2025-01-05 10:20:00"),
            (3, "PLACED", "2025-01-05 10:59:59", "2025-01-07 11:00:00"),
            (4, None, "2025-01-05 10:00:00", "2025-01-07 11:00:00"),
            (5, "PLACED", "2025-01-05 10:00:00", "2025-01-07 11:00:01"),
        ],
        [(6, "SHIPPED", "2025-01-09 08:00:00", "2025-01-09 09:00:00")],
        [(7, "SHIPPED", "2025-01-09 08:30:00", "2025-01-09 09:30:00")],
    ]
    src, out, ckpt = (str(tmp_path / name) for name in ("src", "out", "ckpt"))
    for number, rows in enumerate(deliveries):
        events = spark.createDataFrame(rows, "event_id bigint, status string, updated_at string, received_at string")
        events.selectExpr(
            "event_id", "'o' AS order_id", "status", "timestamp(updated_at) AS updated_at",
            "timestamp(received_at) AS received_at",
        ).write.parquet(f"{src}/{number}")
        _run(jobs.start_hourly_status_changes(jobs.read_stream(spark, f"{src}/*/*.parquet", "order_updates", 1000), out, ckpt))

    def found(df):
        return {(r[0], r[1], r[2]) for r in df.selectExpr("string(window_start)", "status", "events").collect()}

    closed = {("2025-01-05 10:00:00", "PLACED", 2), ("2025-01-05 10:00:00", None, 1)}
    still_open = {("2025-02-20 10:00:00", "PLACED", 1), ("2025-01-09 08:00:00", "SHIPPED", 2)}
    assert found(jobs.read_hourly_status_changes(spark, out)) == closed | still_open
    assert found(jobs.read_final_hours(spark, out)) == closed
    assert jobs.read_final_hours(spark, out).count() == len(closed)
    # A state store per shuffle partition would have to be loaded and stored by every batch.
    assert not list((tmp_path / "ckpt").rglob("state"))


def test_stream_daily_revenue_late_cutoff(spark, small_dir, small_duck):
    shop = Shop(spark, small_dir)
    out = _replayed(
        spark, shop.items, "ingested_at",
        lambda src, o, c: jobs.start_daily_revenue_late_cutoff(
            jobs.read_stream(spark, f"{src}/*/*.parquet", "order_items", 1000), shop.headers, o, c
        ),
    )
    assert_matches_sql(jobs.read_daily_revenue_late_cutoff(spark, out), small_duck, LATE_CUTOFF_SQL)
    # A day closed by the stream never gains on-time lines afterwards.
    final = {r["order_date"]: r for r in jobs.read_final_days(spark, out).collect()}
    whole = {r["order_date"]: r for r in jobs.read_daily_revenue_late_cutoff(spark, out).collect()}
    assert final
    for day, row in final.items():
        assert (row["revenue"], row["lines"]) == (whole[day]["revenue"], whole[day]["lines"])


def test_stream_landing_ingest(spark, small_dir):
    shop = Shop(spark, small_dir)
    out = _replayed(
        spark, shop.landing, "received_at",
        lambda src, o, c: jobs.start_landing_ingest(jobs.read_stream(spark, f"{src}/*/*.parquet", "landing_csv", 1000), o, c),
    )
    batch = landing_jobs.parse_landing_order_items(spark, small_dir, tempfile.mkdtemp(prefix="batch-"))
    assert_same_rows(rows_of_spark(jobs.read_landing_ingest(spark, out)), rows_of_spark(batch))
    quarantine = landing_jobs.landing_quarantine(spark, small_dir, tempfile.mkdtemp(prefix="q-"))
    assert_same_rows(
        rows_of_spark(jobs.read_landing_quarantine(spark, out)),
        rows_of_spark(quarantine.where("feed = 'order_items'")),
    )
