import tempfile

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, rows_of_spark
from tillroll.operators import marts
from tillroll.plans import marts as mart_jobs
from tillroll.plans import publish


def test_stop_during_second_write_then_rerun(spark, sf0001, monkeypatch):
    from tests.conftest import duck_for

    base = tempfile.mkdtemp(prefix="restart-")
    first = rows_of_spark(mart_jobs.build_marts_published(spark, sf0001, base))
    real_write = publish.write_version

    def stop_on_customer_mart(df, base_, table, version):
        if table == "customer_analytics":
            # Write part of the output, then stop as a killed job would.
            df.limit(3).write.parquet(publish.version_path(base_, table, version))
            raise RuntimeError("stopped")
        return real_write(df, base_, table, version)

    monkeypatch.setattr(publish, "write_version", stop_on_customer_mart)
    with pytest.raises(RuntimeError):
        mart_jobs.build_marts_published(spark, sf0001, base)
    # Readers still see the previous complete marts.
    assert_same_rows(rows_of_spark(publish.read_published(spark, base, "customer_analytics")), first)
    monkeypatch.setattr(publish, "write_version", real_write)
    again = mart_jobs.build_marts_published(spark, sf0001, base)
    assert_matches_sql(again, duck_for(sf0001), marts.CUSTOMER_MART_SQL)
    orders = publish.read_published(spark, base, "order_analytics")
    assert_matches_sql(orders, duck_for(sf0001), marts.ORDER_TOTALS_SQL)
