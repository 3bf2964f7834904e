import pytest

from tests.compare import assert_matches_sql
from tillroll.operators import orders as o
from tillroll.plans import reports

CASES = [
    (reports.revenue_by_status, o.REVENUE_BY_STATUS_SQL),
    (reports.order_value_by_status, o.ORDER_VALUE_BY_STATUS_SQL),
    (reports.order_value_outliers, o.ORDER_VALUE_OUTLIERS_SQL),
    (reports.daily_revenue, o.DAILY_REVENUE_SQL),
    (reports.basket_size_histogram, o.BASKET_SIZE_HISTOGRAM_SQL),
    (reports.late_arrival_report, o.LATE_ARRIVAL_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, duck, job, sql):
    assert_matches_sql(job(spark, data_dir), duck, sql)
