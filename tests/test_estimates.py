import math
import tempfile
from collections import Counter
from itertools import combinations

from tests.compare import assert_matches_sql, assert_same_rows, rows_of_duck, rows_of_spark
from tillroll.operators import approx, baskets
from tillroll.plans import estimates

LINES = """
SELECT h.order_id, h.customer_id, h.order_date, h.status, i.order_item_id, i.product_id, i.quantity, i.price
FROM order_items i JOIN order_headers h ON i.order_id = h.order_id
"""


def test_distinct_buyers_within_bound(spark, data_dir, duck):
    got = {r["order_date"]: r for r in estimates.approx_distinct_buyers_by_day(spark, data_dir).collect()}
    _, exact = rows_of_duck(
        duck,
        "SELECT order_date, COUNT(*), COUNT(DISTINCT customer_id) FROM order_headers "
        "WHERE customer_id IS NOT NULL GROUP BY order_date",
    )
    assert len(got) == len(exact)
    for day, orders, buyers in exact:
        assert got[day]["orders"] == orders
        assert abs(got[day]["buyers"] - buyers) <= 0.05 * buyers + 1


def test_order_value_quantiles_within_rank_error(spark, data_dir, duck):
    got = {r["status"]: r for r in estimates.approx_order_value_quantiles(spark, data_dir).collect()}
    _, rows = rows_of_duck(
        duck,
        f"SELECT status, SUM(quantity * price) AS v FROM ({LINES}) GROUP BY status, order_id HAVING v IS NOT NULL",
    )
    by_status = {}
    for status, v in rows:
        by_status.setdefault(status, []).append(v)
    assert set(got) == set(by_status)
    for status, values in by_status.items():
        values.sort()
        n = len(values)
        assert got[status]["orders"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[status][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_top_products_bounds(spark, data_dir, duck):
    got = {r["product_id"]: r["lines"] for r in estimates.approx_top_products(spark, data_dir).collect()}
    _, rows = rows_of_duck(duck, "SELECT product_id, COUNT(*) FROM order_items WHERE product_id IS NOT NULL GROUP BY 1")
    n = sum(c for _, c in rows)
    exact = dict(rows)
    for pid, c in exact.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.005 * n:
            assert pid not in got
    for pid, c in got.items():
        assert abs(c - exact[pid]) <= 0.001 * n


def test_sample_is_stratified_repeatable_and_a_submultiset(spark, data_dir, duck):
    a = estimates.sample_lines_by_status(spark, data_dir)
    b = estimates.sample_lines_by_status(spark, data_dir)
    assert_same_rows(rows_of_spark(a), rows_of_spark(b))
    _, lines = rows_of_duck(duck, LINES)
    population = Counter(lines)
    sample = Counter(rows_of_spark(a))
    assert all(population[row] >= k for row, k in sample.items())
    per_status = Counter(r[3] for r in lines)
    kept = Counter(r[3] for r in rows_of_spark(a))
    for status, n in per_status.items():
        f = 0.01
        assert abs(kept[status] - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def test_copies_of_a_line_are_drawn_one_by_one(spark):
    folder = tempfile.mkdtemp(prefix="copies-")
    spark.range(2000).selectExpr(*(f"'x' AS {c}" for c in approx.SAMPLE_COLUMNS)).write.parquet(f"{folder}/items")
    spark.range(1).selectExpr(*(f"'x' AS {c}" for c in approx.SAMPLE_COLUMNS)).write.csv(f"{folder}/headers", header=True)
    tables = spark.read.csv(f"{folder}/headers", header=True), spark.read.parquet(f"{folder}/items")
    assert 0.4 * 2000 < approx.sample_lines_by_status(*tables, 0.5).count() < 0.6 * 2000


def test_pair_counts_match_sql(spark, data_dir, duck):
    assert_matches_sql(estimates.product_pair_counts(spark, data_dir), duck, baskets.PRODUCT_PAIR_COUNTS_SQL)


def _brute_force_itemsets(duck, min_support):
    _, rows = rows_of_duck(
        duck,
        "SELECT order_id, list(DISTINCT product_id) FILTER (WHERE product_id IS NOT NULL) FROM order_items "
        "WHERE order_id IS NOT NULL GROUP BY order_id",
    )
    sets = [frozenset(items or []) for _, items in rows]
    n = len(sets)
    need = max(math.ceil(min_support * n), 1)
    found = {}
    level = Counter(frozenset([p]) for s in sets for p in s)
    level = {k: v for k, v in level.items() if v >= need}
    size = 1
    while level:
        found.update(level)
        size += 1
        items = sorted({p for k in level for p in k})
        candidates = {frozenset(c) for s in sets for c in combinations(sorted(s & set(items)), size)}
        candidates = {c for c in candidates if all(frozenset(x) in level for x in combinations(c, size - 1))}
        counts = Counter(c for s in sets for c in candidates if c <= s)
        level = {k: v for k, v in counts.items() if v >= need}
    return found, n


def test_frequent_itemsets_match_brute_force(spark, sf0001, odd_dir):
    import tests.conftest as cf

    for path in (sf0001, odd_dir):
        duck = cf.duck_for(path)
        found, n = _brute_force_itemsets(duck, baskets.MIN_SUPPORT)
        got = rows_of_spark(estimates.frequent_itemsets(spark, path))
        expected = [(sorted(k), len(k), v, v / n) for k, v in found.items()]
        assert_same_rows(got, expected)
        rules = rows_of_spark(estimates.product_association_rules(spark, path))
        want = []
        for s, v in found.items():
            if len(s) < 2:
                continue
            for y in s:
                ante = s - {y}
                conf = v / found[ante]
                if conf >= baskets.MIN_CONFIDENCE:
                    want.append((sorted(ante), y, conf, conf / (found[frozenset([y])] / n), v / n))
        assert_same_rows(rules, want)
