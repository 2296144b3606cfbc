"""Merged tables: stops before a commit, replayed batches and odd partition values."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.sources import snapshot_table as S

SCHEMA = T.StructType().add("key", "string").add("month", "string").add("n", "long")


def _merge(spark, path, rows, merge=None, source=None):
    incoming = spark.createDataFrame(rows, SCHEMA)
    return S.merge_into(spark, path, incoming, merge or S.replace_by_key(["key", "month"]), F.col("month"), source)


def _rows(spark, path, partitions=None):
    return sorted(map(tuple, S.read_table(spark, path, SCHEMA, partitions).collect()), key=repr)


def test_a_merge_stopped_before_its_commit_changes_nothing(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/stopped"
    assert _rows(spark, path) == []
    first = [("a", "2021-01", 1), ("b", "2021-01", 2), ("a", "2021-02", 3)]
    _merge(spark, path, first)

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(S, "_commit", stop)
        with pytest.raises(InterruptedError):
            _merge(spark, path, [("a", "2021-01", 9)])
    assert _rows(spark, path) == sorted(first, key=repr)
    _merge(spark, path, [("a", "2021-01", 9)])
    _merge(spark, path, [("a", "2021-01", 9)])
    assert _rows(spark, path) == [("a", "2021-01", 9), ("a", "2021-02", 3), ("b", "2021-01", 2)]


def test_a_named_batch_is_merged_once(spark, scratch_dir):
    path = f"{scratch_dir}/named"
    for source in ("batch 0", "batch 0", "batch 1"):
        assert _merge(spark, path, [("a", "2021-01", 1)], DataFrame.unionByName, source) == ["2021-01"]
    assert _rows(spark, path) == [("a", "2021-01", 1)] * 2


def test_null_empty_and_odd_partition_values(spark, scratch_dir):
    path = f"{scratch_dir}/odd"
    rows = [("a", None, 1), ("b", "", 2), ("c", "x/y=%", 3), ("d", "2021-01", 4)]
    _merge(spark, path, rows)
    _merge(spark, path, [("a", None, 5), ("e", "x/y=%", 6)])
    want = [("a", None, 5), ("b", "", 2), ("c", "x/y=%", 3), ("d", "2021-01", 4), ("e", "x/y=%", 6)]
    assert _rows(spark, path) == sorted(want, key=repr)
    assert _rows(spark, path, ["x/y=%"]) == [("c", "x/y=%", 3), ("e", "x/y=%", 6)]
    assert _merge(spark, path, []) == []
