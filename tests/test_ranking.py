from tests.compare import assert_same_rows, rows_of_spark
from tillroll.operators.ranking import strict_rank


def test_strict_rank_matches_brute_force_with_many_slices(spark):
    # Made-up values with ties, nulls and negatives.
    values = [None, 5, 5, -3, 7, None, 0, 12, 12, 12, 1, 2, 3, 99, -3, 8]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    for descending in (False, True):
        for per_slice in (1, 2, 100):
            got = strict_rank(df, "v", "r", descending=descending, values_per_bucket=per_slice).select("id", "r")
            expected = []
            for i, v in enumerate(values):
                if v is None:
                    expected.append((i, 1))
                    continue
                before = sum(1 for u in values if u is None or (u > v if descending else u < v))
                expected.append((i, 1 + before))
            assert_same_rows(rows_of_spark(got), expected)
