"""Demand forecast and customer value."""

import datetime as dt

from tests.compare import assert_matches_sql, assert_same_rows, rows_of_duck
from tests.conftest import duck_for
from tillroll.operators.marts import ORDER_TOTALS_SQL
from tillroll.operators.outlook import lifetime_value_sql
from tillroll.operators.outlook import product_demand_forecast as forecast
from tillroll.plans import marts, reports
from tillroll.sources.tables import SCHEMAS, Shop

WEEKLY_UNITS = """
SELECT p.product_id, s.week, coalesce(sum(l.quantity), 0) AS units
FROM (SELECT DISTINCT product_id FROM products) p CROSS JOIN range(-8, 0) s(week)
LEFT JOIN (SELECT i.product_id, i.quantity, CAST(floor((h.order_date - DATE '2026-01-01') / 7) AS INT) AS week
           FROM order_items i JOIN order_headers h ON i.order_id = h.order_id) l
  ON l.product_id = p.product_id AND l.week = s.week
GROUP BY p.product_id, s.week
"""


def test_forecast_beats_the_mean_of_four_weeks(spark, sf001):
    _, rows = rows_of_duck(duck_for(sf001), WEEKLY_UNITS)
    units = {(product, week): int(n) for product, week, n in rows}
    got = reports.product_demand_forecast(spark, sf001).collect()
    products = {product for product, _ in units}
    weeks = {dt.date(2026, 1, 1) + dt.timedelta(weeks=k): k for k in range(-4, 4)}
    assert sorted((r.product_id, r.week_start) for r in got) == sorted((p, w) for p in products for w in weeks)
    error = plain = 0
    for r in got:
        assert r.forecast_units >= 0 and r.backtest == (weeks[r.week_start] < 0)
        if r.backtest:
            assert r.actual_units == units[r.product_id, weeks[r.week_start]]
            error += abs(r.actual_units - r.forecast_units)
            plain += abs(r.actual_units - sum(units[r.product_id, k] for k in range(-8, -4)) / 4)
        else:
            assert r.actual_units is None
    assert error < plain


def test_forecast_uses_no_later_data(spark, odd_dir):
    shop, cut = Shop(spark, odd_dir), dt.date(2025, 12, 4)
    early = shop.headers.where(f"order_date < '{cut}'")
    whole, cut_off = (
        {(r.product_id, r.week_start): r.forecast_units for r in forecast(shop.products, h, shop.items).where("backtest").collect()}
        for h in (shop.headers, early)
    )
    assert whole == cut_off and any(whole.values())


def test_lifetime_value(spark, data_dir, duck):
    assert_matches_sql(marts.customer_lifetime_value(spark, data_dir), duck, lifetime_value_sql(ORDER_TOTALS_SQL))


def test_forecast_is_the_median_of_six_weeks(spark):
    # Made-up sales: 1 to 6 units in the six weeks before 2026, a large return before that.
    time, last = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), dt.date(2025, 12, 31)
    headers = [(f"O{k}", "C", last - dt.timedelta(weeks=k), "x", time) for k in range(10)]
    items = [("I", f"O{k}", "P", k + 1 if k < 6 else -50, None, time) for k in range(10)]
    products = spark.createDataFrame([("P", None, None, None), ("Q", None, None, None)], SCHEMAS["products"])
    rows = spark.createDataFrame(headers, SCHEMAS["order_headers"]), spark.createDataFrame(items, SCHEMAS["order_items"])
    got = forecast(products, *rows).groupBy("product_id", "backtest").avg("forecast_units").collect()
    assert_same_rows([tuple(r) for r in got], [("P", True, 0.0), ("P", False, 3.5), ("Q", True, 0.0), ("Q", False, 0.0)])
