import re

import pytest

from tests.compare import assert_matches_sql
from tillroll.operators import cleaning, marts, profiling, quality, sales
from tillroll.plans import marts as mart_jobs
from tillroll.plans import reports
from tillroll.sources.tables import Shop

CASES = [
    (mart_jobs.clean_tables, cleaning.CLEAN_TABLES_SQL),
    (mart_jobs.order_totals, marts.ORDER_TOTALS_SQL),
    (mart_jobs.build_marts, marts.CUSTOMER_MART_SQL),
    (mart_jobs.build_marts_published, marts.CUSTOMER_MART_SQL),
    (mart_jobs.top_customers_report, marts.TOP_CUSTOMERS_SQL),
    (reports.join_counts, quality.JOIN_COUNTS_SQL),
    (reports.referential_integrity_report, quality.REFERENTIAL_INTEGRITY_REPORT_SQL),
    (reports.conflicting_key_report, quality.CONFLICTING_KEY_REPORT_SQL),
    (reports.hot_key_report, quality.HOT_KEY_REPORT_SQL),
    (reports.ingest_validation_report, profiling.INGEST_VALIDATION_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, duck, job, sql):
    assert_matches_sql(job(spark, data_dir), duck, sql)


def test_shoppers_dealt_over_salts_are_not_broadcast(spark, sf0001):
    shop = Shop(spark, sf0001)
    tables = [
        marts.order_mart(shop.shoppers, shop.headers, shop.items),
        sales.sales_table(shop.shoppers, shop.products, shop.headers, shop.items),
    ]
    for table in tables:
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert re.findall(r"(\w+Join) \[customer_id#\d+, (?:cast\()?salt#", plan) == ["SortMergeJoin"]
