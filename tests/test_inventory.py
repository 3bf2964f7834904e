import pytest

from tests.compare import assert_matches_sql, assert_same_rows, rows_of_duck, rows_of_spark
from tillroll.operators import products, profiling, windows
from tillroll.plans import reports

CASES = [
    (reports.summary_stats, profiling.SUMMARY_STATS_SQL),
    (reports.row_counts, profiling.ROW_COUNTS_SQL),
    (reports.null_profile, profiling.NULL_PROFILE_SQL),
    (reports.unsold_products, products.UNSOLD_PRODUCTS_SQL),
    (reports.top_products, products.TOP_PRODUCTS_SQL),
    (reports.category_revenue, products.CATEGORY_REVENUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, duck, job, sql):
    assert_matches_sql(job(spark, data_dir), duck, sql)


def test_running_spend_and_rank(spark, data_dir, duck):
    for job, sql in ((reports.running_spend, windows.RUNNING_SPEND_SQL),
                     (reports.order_recency_rank, windows.ORDER_RECENCY_RANK_SQL)):
        cols, expected = rows_of_duck(duck, sql)
        got = job(spark, data_dir)
        assert got.columns == cols
        assert_same_rows(rows_of_spark(got), expected)


JOINS = [
    (reports.order_lines_report, "ORDER_LINES_SQL"),
    (reports.customer_lines_report, "CUSTOMER_LINES_SQL"),
    (reports.product_sales_report, "PRODUCT_SALES_SQL"),
]


@pytest.mark.parametrize("job,name", JOINS, ids=[j[0].__name__ for j in JOINS])
def test_joins_match_sql(spark, data_dir, duck, job, name):
    from tillroll.operators import lines

    cols, expected = rows_of_duck(duck, getattr(lines, name))
    got = job(spark, data_dir).select(*cols)
    assert_same_rows(rows_of_spark(got), expected)


def test_product_revenue(spark, data_dir, duck):
    assert_matches_sql(reports.product_revenue(spark, data_dir), duck, products.PRODUCT_REVENUE_SQL)
