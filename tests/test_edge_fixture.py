"""A small hand-written shop with every kind of dirt, and the results each operator must give.

All rows are made up for the test: an exact duplicate shopper and line, a null
email, a shopper without orders, a null customer key, an unsold product, a
cancelled order, two orders on the same day, an order without lines, a null
status, a null quantity, a null product and an orphan line.
"""

import datetime as dt
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows, rows_of_spark
from tillroll.operators import cleaning, marts, products, profiling, quality
from tillroll.operators.lines import order_lines
from tillroll.sources.tables import SCHEMAS

T = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def d(s):
    return dt.date.fromisoformat(s) if s else None


def m(s):
    return Decimal(s) if s else None


@pytest.fixture(scope="module")
def shop(spark):
    shoppers = [
        ("C1", "Ada", "ada@example.com", "UK", d("2024-01-05")),
        ("C2", "Bo", None, "USA", d("2024-02-10")),
        ("C2", "Bo", None, "USA", d("2024-02-10")),
        ("C3", "Cy", "cy@example.com", "India", d("2024-03-15")),
        (None, "Nobody", "nobody@example.com", "Germany", d("2024-04-01")),
    ]
    catalogue = [
        ("PR1", "Lamp", "Home", m("10.00")),
        ("PR2", "Novel", "Books", m("5.50")),
        ("PR3", "Ball", "Sports", m("20.00")),
        ("PR4", "Rug", "Home", m("99.99")),
    ]
    headers = [
        ("O1", "C1", d("2025-01-01"), "SHIPPED", T),
        ("O2", "C1", d("2025-02-01"), "CANCELLED", T),
        ("O3", "C1", d("2025-02-01"), "PLACED", T),
        ("O4", "C2", d("2025-01-15"), "SHIPPED", T),
        ("O5", "C2", d("2025-03-01"), "PLACED", T),
        ("O6", None, d("2025-01-20"), None, T),
    ]
    items = [
        ("I1", "O1", "PR1", 2, m("10.00"), T),
        ("I2", "O1", "PR2", 1, m("5.50"), T),
        ("I3", "O2", "PR3", 1, m("20.00"), T),
        ("I4", "O3", "PR2", 2, m("5.50"), T),
        ("I4", "O3", "PR2", 2, m("5.50"), T),
        ("I5", "O4", "PR1", 3, m("9.00"), T),
        ("I6", "O4", "PR2", None, m("5.50"), T),
        ("I7", "O6", None, 1, m("7.00"), T),
        ("I8", "O9", "PR3", 1, m("27.00"), T),
    ]
    return {
        "shoppers": spark.createDataFrame(shoppers, SCHEMAS["shoppers"]),
        "products": spark.createDataFrame(catalogue, SCHEMAS["products"]),
        "order_headers": spark.createDataFrame(headers, SCHEMAS["order_headers"]),
        "order_items": spark.createDataFrame(items, SCHEMAS["order_items"]),
    }


def lines_of(shop):
    return order_lines(shop["order_headers"], shop["order_items"])


def test_row_counts(shop):
    got = rows_of_spark(profiling.row_counts(shop))
    assert_same_rows(got, [("products", 4), ("shoppers", 5), ("order_headers", 6), ("order_items", 9)])


def test_null_profile(shop):
    got = {(r[0], r[1]): r[3] for r in rows_of_spark(profiling.null_profile(shop))}
    nonzero = {k: v for k, v in got.items() if v}
    assert nonzero == {
        ("shoppers", "customer_id"): 1,
        ("shoppers", "email"): 2,
        ("order_headers", "customer_id"): 1,
        ("order_headers", "status"): 1,
        ("order_items", "product_id"): 1,
        ("order_items", "quantity"): 1,
    }


def test_cleaning(shop):
    s, h, i = cleaning.clean_shop(shop["shoppers"], shop["order_headers"], shop["order_items"])
    assert (s.count(), h.count(), i.count()) == (3, 5, 7)
    again = cleaning.clean_shop(s, h, i)
    assert tuple(x.count() for x in again) == (3, 5, 7)


def test_join_counts(shop):
    cleaned = cleaning.clean_shop(shop["shoppers"], shop["order_headers"], shop["order_items"])
    got = rows_of_spark(quality.join_counts(shop["shoppers"], shop["products"], shop["order_headers"],
                                            shop["order_items"], cleaned))
    assert_same_rows(got, [("order_lines", 8), ("customer_lines", 9), ("product_sales", 8),
                           ("clean_customer_lines", 6)])


def test_revenue_by_status(shop):
    from tillroll.operators.orders import revenue_by_status

    got = rows_of_spark(revenue_by_status(lines_of(shop)))
    assert_same_rows(got, [("SHIPPED", m("52.50"), 4, 17.5), ("PLACED", m("22.00"), 2, 11.0),
                           ("CANCELLED", m("20.00"), 1, 20.0), (None, m("7.00"), 1, 7.0)])


def test_products(shop):
    top = rows_of_spark(products.top_products_report(shop["products"], shop["order_items"]))
    assert [(r[1], r[3]) for r in sorted(top)] == [("PR1", m("47.00")), ("PR3", m("47.00")), ("PR2", m("27.50"))]
    cats = rows_of_spark(products.product_insights_sections(shop["products"], shop["order_items"])["category"])
    assert [(r[4], r[5]) for r in sorted(cats, key=lambda r: r[1])] == [
        ("Home", m("47.00")), ("Sports", m("47.00")), ("Books", m("27.50"))]
    unsold = rows_of_spark(products.unsold_products(shop["products"], shop["order_items"]))
    assert [r[0] for r in unsold] == ["PR4"]


def test_marts(shop):
    s, h, i = cleaning.clean_shop(shop["shoppers"], shop["order_headers"], shop["order_items"])
    orders = marts.order_mart(s, h, i)
    assert_same_rows(rows_of_spark(orders.select("order_id", "order_revenue")),
                     [("O1", m("25.50")), ("O2", m("20.00")), ("O3", m("11.00")), ("O4", m("27.00"))])
    assert_same_rows(rows_of_spark(marts.customer_mart(orders)), [("C1", m("56.50"), 3), ("C2", m("27.00"), 1)])
