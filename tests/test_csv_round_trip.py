"""CSV copies of made-up hostile values come back as written, and the sales table built from such files."""

import datetime as dt
import tempfile

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, rows_of_spark
from tests.conftest import duck_for
from tillroll.operators.sales import SALES_TABLE_SQL
from tillroll.plans import exports
from tillroll.sources.files import read_csv, read_partitioned, write_csv, write_partitioned
from tillroll.sources.tables import SCHEMAS, Shop

TEXTS = [None, "", " ", "  a ", "a,b", '"', '""', 'say "x"', "\n", "\r", "\r\n", "a\nb", "a\r", "\\", "\\N", 'a\\"', "null"]
TEXTS += ["\t", "é日本🙂", "﻿x", "#x", "~", "~~a", "__HIVE_DEFAULT_PARTITION__x", "a/b=c%", "2025-01-01"]
TIME = dt.datetime(2025, 3, 30, 1, 2, 3, 123456, dt.timezone.utc)


@pytest.fixture(scope="module")
def hostile(spark):
    rows = [(text, f"C{i}", dt.date(2025, 1, 1), text, TIME) for i, text in enumerate(TEXTS)]
    rows += [("O", text, None, "x", TIME + dt.timedelta(microseconds=i)) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMAS["order_headers"])


def test_every_value_survives(spark, hostile):
    path = tempfile.mkdtemp(prefix="csv-") + "/copy"
    write_csv(hostile, path)
    assert_same_rows(rows_of_spark(read_csv(spark, path, SCHEMAS["order_headers"])), rows_of_spark(hostile))


def test_every_value_survives_as_folder_name(spark, hostile):
    path = tempfile.mkdtemp(prefix="csv-") + "/copy"
    write_partitioned(hostile, path, "status")
    schema = "order_id string, customer_id string, order_date date, ingested_at timestamp, status string"
    back = read_partitioned(spark, path, schema, "status").select(*hostile.columns)
    assert_same_rows(rows_of_spark(back), rows_of_spark(hostile))


def test_sales_table_equals_sql(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="csv-")
    for name in ("shoppers", "products", "order_headers", "order_items"):
        write_csv(Shop(spark, odd_dir).table(name).repartition(3), f"{folder}/{name}.csv")
    for _ in range(2):
        table = exports.sales_table_from_csv(spark, folder, f"{folder}/sales")
    assert_matches_sql(table, duck_for(odd_dir), SALES_TABLE_SQL)
