"""What is to come: weekly demand per product, and what customers will be worth."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import money, round_cents

# Weeks forecast, and known weeks that each forecast rests on.
WEEKS_AHEAD = 4
WEEKS_KNOWN = 6


def product_demand_forecast(
    products: DataFrame, headers: DataFrame, items: DataFrame, today: dt.date = dt.date(2026, 1, 1)
) -> DataFrame:
    """Units per catalogue product for the four weeks from ``today``, and what was forecast for the last four.

    A forecast is the median of the product's units in the six weeks before. A
    bulk order or a week without sales hardly moves it, and of all constant
    forecasts it has the least absolute error. The forecasts of the known weeks
    use only the weeks before them.
    """
    first = -WEEKS_AHEAD - WEEKS_KNOWN
    week = F.floor(F.datediff("order_date", F.lit(today)) / 7)
    dated = headers.select("order_id", week.alias("week")).where(F.col("week").between(first, -1))
    sold = items.select("order_id", "product_id", "quantity").join(dated, "order_id")
    weekly = [F.coalesce(F.sum(F.when(F.col("week") == k, F.col("quantity"))), F.lit(0)) for k in range(first, 0)]
    units = sold.groupBy("product_id").agg(F.array(*weekly).alias("units"))
    none = F.array(*[F.lit(0).cast("long")] * -first)
    listed = products.select("product_id").distinct().join(units, "product_id", "left")
    listed = listed.select("product_id", F.coalesce("units", none).alias("units"))

    def forecast(start: int):
        """The median of the known weeks before the week ``start``."""
        known = F.sort_array(F.slice("units", start - WEEKS_KNOWN - first + 1, WEEKS_KNOWN))
        middle = F.element_at(known, WEEKS_KNOWN // 2) + F.element_at(known, (WEEKS_KNOWN + 2) // 2)
        return F.greatest(middle / 2, F.lit(0.0))

    def row(k: int):
        actual = F.element_at("units", k - first + 1) if k < 0 else F.lit(None)
        return F.struct(
            F.lit(today + dt.timedelta(weeks=k)).alias("week_start"),
            F.lit(k < 0).alias("backtest"),
            actual.cast("long").alias("actual_units"),
            forecast(-WEEKS_AHEAD if k < 0 else 0).alias("forecast_units"),
        )

    rows = F.explode(F.array(*[row(k) for k in range(-WEEKS_AHEAD, WEEKS_AHEAD)]))
    return listed.select("product_id", rows.alias("row")).select("product_id", "row.*")


def customer_lifetime_value(
    orders: DataFrame, as_of: dt.date = dt.date(2026, 1, 1), horizon_days: int = 365
) -> DataFrame:
    """Per customer of the order mart: spend before ``as_of``, and the spend to expect in the days after.

    The first order only starts the clock: the others, divided by the time since
    then, give the frequency, which is multiplied with the mean order value.
    Undated orders count. Nothing is clipped, so returns can make values negative.
    """
    known = orders.where(F.col("order_date").isNull() | (F.col("order_date") < F.lit(as_of)))
    spend = known.groupBy("customer_id").agg(
        money(round_cents(F.sum("order_revenue")), 38).alias("total_spend"),
        F.count(F.lit(1)).alias("order_count"),
        F.count("order_revenue").alias("priced"),
        F.min("order_date").alias("first_order_date"),
    )
    value = F.try_divide(F.col("total_spend").cast("double"), F.col("priced").cast("double"))
    days = F.datediff(F.lit(as_of), "first_order_date")
    return spend.withColumn("avg_order_value", value).select(
        "customer_id",
        "total_spend",
        "order_count",
        "first_order_date",
        "avg_order_value",
        (F.col("avg_order_value") * (F.col("order_count") - 1) / days * horizon_days).alias("projected_spend"),
    )


def lifetime_value_sql(order_totals: str) -> str:
    """The same from the SQL of the order mart, as of 2026-01-01 and for 365 days."""
    return f"""
WITH c AS (
  SELECT customer_id, SUM(order_revenue) AS total_spend, COUNT(*) AS order_count, COUNT(order_revenue) AS priced,
         MIN(order_date) AS first_order_date
  FROM ({order_totals}) WHERE order_date IS NULL OR order_date < DATE '2026-01-01' GROUP BY customer_id)
SELECT customer_id, total_spend, order_count, first_order_date,
       CAST(total_spend AS DOUBLE) / nullif(priced, 0) AS avg_order_value,
       CAST(total_spend AS DOUBLE) / nullif(priced, 0) * (order_count - 1)
         / (DATE '2026-01-01' - first_order_date) * 365 AS projected_spend
FROM c
"""
