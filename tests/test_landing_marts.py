"""The flow from landed files to marts: results, repeated loads, files over several runs, and a stop."""

import tempfile

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, rows_of_spark
from tests.conftest import duck_for
from tillroll.plans import landing_marts, publish
from tillroll.sources.landing import FEEDS, loaded_deliveries
from tillroll.sources.tables import Shop


def with_landed_records(spark, folder):
    """DuckDB over the shop's tables and the accepted records of each feed."""
    duck = duck_for(folder)
    for feed in FEEDS:
        rows = loaded_deliveries(Shop(spark, folder).landing, feed).where("reason IS NULL")
        path = tempfile.mkdtemp(prefix="landed-") + "/rows"
        rows.drop("line", "reason", "redelivery").write.parquet(path)
        duck.execute(f"CREATE VIEW landed_{feed} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return duck


def test_marts_equal_sql_and_loading_again_changes_nothing(spark, data_dir):
    base = tempfile.mkdtemp(prefix="flow-")
    duck = with_landed_records(spark, data_dir)
    kept = []
    for _ in range(2):
        assert_matches_sql(landing_marts.landing_to_marts(spark, data_dir, base), duck, landing_marts.LANDING_TO_MARTS_SQL)
        kept.append({t: sorted(map(str, publish.read_published(spark, base, t).collect())) for t in landing_marts.TABLES})
    assert kept[0] == kept[1] and kept[0]["quarantine"]


def test_files_over_several_runs_and_a_stop(spark, odd_dir, monkeypatch):
    """Half of the files arrive later, and the run that loads them is stopped before it publishes."""
    whole, folder, base = Shop(spark, odd_dir), tempfile.mkdtemp(prefix="shop-"), tempfile.mkdtemp(prefix="flow-")
    for name in ("shoppers", "order_headers", "order_items"):
        whole.table(name).write.parquet(f"{folder}/{name}.parquet")
    parts = [whole.landing.where(f"abs(hash(source_file)) % 2 = {k}") for k in (0, 1)]
    parts[0].write.parquet(f"{folder}/landing_csv.parquet")
    first = rows_of_spark(landing_marts.landing_to_marts(spark, folder, base))
    parts[1].write.mode("append").parquet(f"{folder}/landing_csv.parquet")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(publish, "mark_published", stop)
        with pytest.raises(RuntimeError):
            landing_marts.landing_to_marts(spark, folder, base)
    assert_same_rows(rows_of_spark(publish.read_published(spark, base, "customer_mart")), first)
    got = landing_marts.landing_to_marts(spark, folder, base)
    assert_matches_sql(got, with_landed_records(spark, odd_dir), landing_marts.LANDING_TO_MARTS_SQL)
