"""Matching order lines with headers from two streams, on made-up rows and on whole tables."""

import datetime as dt
import random
import tempfile

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, rows_of_spark
from tests.conftest import duck_for
from tests.stream_staging import deliver, stage
from tillroll.sources.tables import SCHEMAS, Shop
from tillroll.streaming import matching

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
WAIT = dt.timedelta(days=3)


def day(n, micros=0):
    return START + dt.timedelta(days=n, microseconds=micros)


def replayed(spark, items, headers, chunks, wait_days):
    """Both tables in chunks, the job started again after each, then the end of both streams."""
    work = tempfile.mkdtemp(prefix="match-")
    tables = {"order_items": items, "order_headers": headers}
    parts = {name: stage(rows, "ingested_at", f"{work}/staged-{name}", chunks[name]) for name, rows in tables.items()}

    def run():
        streams = [matching.read_closable(spark, f"{work}/{name}", name) for name in tables]
        matching.start_match_order_lines(*streams, f"{work}/out", f"{work}/ckpt", wait_days).awaitTermination()

    early = None
    for k in range(max(map(len, parts.values()))):
        for name, folders in parts.items():
            if k < len(folders):
                deliver(spark, folders[k], f"{work}/{name}")
        run()
        early = matching.read_matched_lines(spark, f"{work}/out").where("NOT matched").count()
    matching.close(spark, [f"{work}/{name}" for name in tables], wait_days)
    run()
    run()
    return matching.read_matched_lines(spark, f"{work}/out"), early


@pytest.fixture(scope="module")
def rows():
    """Made-up rows: partners just inside and outside the wait, repeated rows, missing ids, and random ones."""
    rng = random.Random(4)
    items = [("I1", "O1", "P", 1, None, day(10)), ("I2", "O2", "P", 1, None, day(10)), ("I3", "O3", "P", 1, None, day(10))]
    headers = [("O1", "C1", None, "x", day(7)), ("O2", "C1", None, "x", day(7, -1)), ("O3", None, None, None, day(13))]
    items += [("I4", "O4", "P", 1, None, day(10)), ("I5", None, "P", 1, None, day(2)), (None, None, None, None, None, day(3))]
    headers += [("O4", "C1", None, "x", day(13, 1)), (None, "C1", None, "x", day(2)), ("O9", "C9", None, "x", day(4))]
    items += [(f"R{k}", f"O{rng.randrange(20, 60)}", "P", k, None, day(rng.random() * 20)) for k in range(150)]
    headers += [(f"O{rng.randrange(20, 60)}", f"C{k}", None, "x", day(rng.random() * 20)) for k in range(60)]
    return items + items[:5], headers + headers[:3]


@pytest.mark.parametrize("chunks", [{"order_items": 3, "order_headers": 3}, {"order_items": 1, "order_headers": 3}])
def test_any_split_gives_the_same_pairs(spark, rows, chunks):
    items, headers = rows
    want = []
    for item in items:
        found = [h for h in headers if item[1] is not None and h[0] == item[1] and abs(h[4] - item[5]) <= WAIT]
        want += [(*item, *h[1:4], True) for h in found] or [(*item, None, None, None, False)]
    tables = spark.createDataFrame(items, SCHEMAS["order_items"]), spark.createDataFrame(headers, SCHEMAS["order_headers"])
    got, early = replayed(spark, *tables, chunks, wait_days=3)
    assert_same_rows(rows_of_spark(got), want)
    # Lines whose wait was over were reported while the streams still ran.
    assert early > 0 or chunks["order_items"] == 1


def test_whole_tables(spark, odd_dir):
    shop = Shop(spark, odd_dir)
    got, _ = replayed(spark, shop.items, shop.headers, {"order_items": 3, "order_headers": 3}, matching.WAIT_DAYS)
    assert_matches_sql(got, duck_for(odd_dir), matching.MATCHED_LINES_SQL)
