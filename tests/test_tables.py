"""Keyed tables and the shared folder."""

from __future__ import annotations

import tempfile

from samebytes.operators.tables import KeyedTable, replace_by_key
from samebytes.session import fresh_dir, shared_dir


def test_merge_replaces_by_key_and_repeats_are_no_ops(spark):
    folder = tempfile.mkdtemp(prefix="keyed-") + "/t"
    table = KeyedTable(folder, ["k"], n_buckets=8)
    table.create(spark.createDataFrame([(i, f"v{i}") for i in range(20)], "k int, v string"))
    update = spark.createDataFrame([(3, "new3"), (25, "v25"), (25, "v25")], "k int, v string")
    table.merge(update, replace_by_key(["k"]))
    first = sorted(tuple(r) for r in table.read().collect())
    table.merge(update, replace_by_key(["k"]))
    assert sorted(tuple(r) for r in table.read().collect()) == first
    assert len(first) == 21 and (3, "new3") in first and (25, "v25") in first

    # A new handle on the same folder buckets rows the same way.
    again = KeyedTable(folder, ["k"], n_buckets=99)
    assert again.n_buckets == 8
    again.merge(spark.createDataFrame([(4, "new4")], "k int, v string"), replace_by_key(["k"]))
    rows = dict(tuple(r) for r in again.read().collect())
    assert rows[4] == "new4" and len(rows) == 21


def test_merge_into_missing_table_creates_it(spark):
    folder = tempfile.mkdtemp(prefix="keyed-") + "/t"
    table = KeyedTable(folder, ["k"])
    assert not table.exists()
    table.merge(spark.createDataFrame([(1, "a"), (1, "a")], "k int, v string"), replace_by_key(["k"]))
    assert [tuple(r) for r in table.read().collect()] == [(1, "a")]


def test_shared_dir_comes_from_the_session(spark):
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark))
