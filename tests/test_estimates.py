"""Estimates checked against exact answers on the test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from samebytes.operators import approx as A
from samebytes.plans import reports
from samebytes.plans.common import listed


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_estimates_within_tolerance(spark, sf):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    d = os.path.join(root, sf)
    files = listed(spark, d)
    readable = files.where(F.col("content").isNotNull())
    exact = readable.select("content").distinct().count()
    n = readable.count()
    est = reports.approx_distinct_contents(spark, d).first()
    assert est["n_files"] == n
    assert abs(est["n_contents_est"] - exact) <= 0.03 * exact

    counts = readable.groupBy("content").count()
    dup = counts.where("count > 1").agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    share = dup / n if n else 0.0
    got = reports.approx_duplicate_file_share(spark, d).first()["share_est"]
    assert abs(got - share) <= max(0.05 * share, 0.002 if share < 0.04 else 0.0)

    per_class = {r["label"]: r for r in reports.approx_distinct_contents_per_class(spark, d).collect()}
    exact_pc = readable.groupBy("label").agg(F.countDistinct("content").alias("c"), F.count("*").alias("n"))
    for r in exact_pc.collect():
        e = per_class[r["label"]]
        assert e["n_files"] == r["n"]
        assert abs(e["n_contents_est"] - r["c"]) <= max(0.05 * r["c"], 2)

    sizes = sorted(r["size"] for r in files.select("size").collect())
    qrows = reports.approx_size_quantiles(spark, d).orderBy("q").collect()
    prev = None
    for r in qrows:
        shorter = sum(1 for s in sizes if s < r["size_est"])
        no_longer = sum(1 for s in sizes if s <= r["size_est"])
        assert shorter <= (r["q"] + 0.01) * len(sizes)
        assert no_longer >= (r["q"] - 0.01) * len(sizes)
        assert r["size_est"] in sizes and (prev is None or r["size_est"] >= prev)
        prev = r["size_est"]

    top = {r["size"]: r["n_files_est"] for r in reports.approx_top_sizes(spark, d).collect()}
    total = len(sizes)
    exact_counts = {}
    for s in sizes:
        exact_counts[s] = exact_counts.get(s, 0) + 1
    for s, c in exact_counts.items():
        if c > 0.02 * total:
            assert s in top
        if c < 0.01 * total:
            assert s not in top
    for s, e in top.items():
        assert abs(e - exact_counts[s]) <= 0.002 * total


def test_size_quantiles_on_small_frame(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 101)], "size bigint")
    rows = {r["q"]: r["size_est"] for r in A.size_quantiles(df).collect()}
    assert rows[0.5] in (50, 51) and rows[0.99] in (99, 100)
