import os
import tempfile

import pytest

from tests.compare import assert_same_rows, rows_of_spark
from tillroll.plans import keyed


def data_files(root):
    """Path and modification time of every Parquet file below ``root``."""
    paths = [os.path.join(folder, n) for folder, _, names in os.walk(root) for n in names if n.endswith(".parquet")]
    return {path: os.stat(path).st_mtime_ns for path in paths}


def _write(spark, path, rows, changed=None):
    changed = changed and spark.createDataFrame([(k,) for k in changed], "k string")
    keyed.write_changes(spark, path, spark.createDataFrame(rows, "k string, v int"), ["k"], changed)


def _rows(spark, path):
    return rows_of_spark(keyed.read_current(spark, path, ["k"]))


def test_changes_replace_whole_keys_and_touch_no_stored_file(spark):
    # Made-up keyed rows, including a null key and a key with two rows.
    path = os.path.join(tempfile.mkdtemp(prefix="keyed-"), "t")
    _write(spark, path, [("A", 1), ("A", 2), ("B", 3), ("C", None), (None, 4)])
    before = data_files(path)
    for _ in range(2):  # a repeated change leaves the same rows
        _write(spark, path, [("A", 10), (None, 40), ("D", 5)], changed=["A", "B", "D"])
        assert_same_rows(_rows(spark, path), [("A", 10), ("C", None), (None, 40), ("D", 5)])
    assert before.items() <= data_files(path).items()
    _write(spark, path, [("B", 30)])
    assert_same_rows(_rows(spark, path), [("A", 10), ("B", 30), ("C", None), (None, 40), ("D", 5)])


def test_a_stop_before_the_log_entry_loses_nothing(spark, monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="keyed-"), "t")
    _write(spark, path, [("A", 1), ("B", 2)])
    real = spark.createDataFrame

    def stop_at_log(data, schema):
        if schema == keyed.LOG_SCHEMA:
            raise RuntimeError("stopped")
        return real(data, schema)

    monkeypatch.setattr(spark, "createDataFrame", stop_at_log)
    with pytest.raises(RuntimeError):
        _write(spark, path, [("A", 9)])
    monkeypatch.undo()
    assert_same_rows(_rows(spark, path), [("A", 1), ("B", 2)])
    _write(spark, path, [("A", 9)])
    assert_same_rows(_rows(spark, path), [("A", 9), ("B", 2)])


def test_a_full_part_bounds_what_is_read(spark, monkeypatch):
    monkeypatch.setattr(keyed, "CHANGES_PER_FULL", 2)
    path = os.path.join(tempfile.mkdtemp(prefix="keyed-"), "t")
    for i in range(7):
        _write(spark, path, [("A", i), (f"K{i}", i)])
        assert len(keyed.current_parts(spark, path)) <= 2
    assert_same_rows(_rows(spark, path), [("A", 6), *[(f"K{i}", i) for i in range(7)]])
