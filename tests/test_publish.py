import tempfile

from tests.compare import assert_same_rows, rows_of_spark
from tillroll.plans.keyed import current_parts, merge_newest


def test_an_older_delivery_merged_late_does_not_replace_a_newer_row(spark):
    # Made-up deliveries: key, load time, value.
    path = tempfile.mkdtemp(prefix="merge-") + "/t"

    def merged(*rows):
        incoming = spark.createDataFrame(rows, "k string, at int, v string")
        return rows_of_spark(merge_newest(spark, path, incoming, ["k"], ["at"]))

    merged(("A", 5, "new"), ("B", 1, "old"), (None, 3, "none"))
    rows = ("A", 2, "stale"), ("B", 4, "newer"), (None, 3, "again"), ("C", 1, "first")
    for _ in range(2):  # merging the same rows again writes nothing
        assert_same_rows(merged(*rows), [("A", 5, "new"), ("B", 4, "newer"), (None, 3, "again"), ("C", 1, "first")])
        assert len(current_parts(spark, path)) == 2
    # Only the changed rows were written.
    assert spark.read.parquet(f"{path}/{current_parts(spark, path)[1].folder}").count() == 3
