"""Physical plan checks: bytes stay out of shuffles, filters reach the scan,
no cartesian products and no Python evaluation in the grouping jobs."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from samebytes.operators import feeds
from samebytes.plans import channels, dataset, reports


def _formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _exchange_inputs(text: str) -> list[str]:
    blocks = re.split(r"\n\(\d+\) ", text)
    return [b for b in blocks if b.startswith(("Exchange", "ShuffleExchange", "BroadcastExchange"))]


@pytest.fixture(scope="module")
def data(tiny_dir):
    if not os.path.isdir(tiny_dir):
        pytest.skip("no test tables")
    return tiny_dir


@pytest.mark.parametrize("job", [dataset.duplicate_groups, dataset.classify_groups, dataset.removal_total,
                                 channels.feed_removal_plan, reports.top_shared_sizes,
                                 dataset.size_buckets])
def test_no_bytes_in_exchanges(spark, data, job):
    text = _formatted(job(spark, data))
    for block in _exchange_inputs(text):
        assert not re.search(r"\bcontent#", block.split("\n\n")[0]), block
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_size_only_jobs_do_not_read_content(spark, data):
    text = _formatted(dataset.size_buckets(spark, data))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas and all("content" not in s for s in schemas)
    assert "StringStartsWith(path,/data/trainset/)" in text


def test_verified_groups_keep_bytes_to_candidates(spark, data):
    text = _formatted(dataset.verified_duplicate_groups(spark, data))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


@pytest.mark.parametrize("job", [dataset.duplicate_groups, dataset.removal_total, reports.group_size_distribution])
def test_partial_aggregation_before_the_shuffle(spark, data, job):
    text = _formatted(job(spark, data))
    tree = text.split("\n\n")[0].splitlines()
    first_exchange = next(i for i, line in enumerate(tree) if "Exchange" in line)
    assert any("Aggregate" in line for line in tree[first_exchange + 1:]), "\n".join(tree)
    assert re.search(r"partial_(count|collect_list|sum)", text)


def test_manifest_jobs_keep_bytes_out_of_exchanges(spark, data):
    from samebytes.operators import manifest as M
    from samebytes.sources.tables import MANIFEST, read_records, read_store
    accepted = M.accepted_announcements(read_records(spark, data, MANIFEST))
    joined = M.announced_files(accepted, M.store_index(read_store(spark, data)))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = _formatted(joined)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    blocks = _exchange_inputs(text)
    assert any("hashpartitioning(path" in b for b in blocks), text
    for block in blocks:
        assert not re.search(r"\bcontent#", block.split("\n\n")[0]), block


def test_removal_plan_at_scale_shape(spark, data):
    from samebytes.operators.policy import removal_plan
    from samebytes.plans.common import hashed
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = _formatted(removal_plan(hashed(spark, data, keep=False)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in text
    for block in _exchange_inputs(text):
        assert not re.search(r"\bcontent#", block.split("\n\n")[0]), block


def test_final_groups_collect_no_members_for_a_broadcast(spark):
    groups = spark.createDataFrame(
        [(1, ["a", "b"], 2, None), (1, ["a", "b", "c"], 3, None)], "size long, paths array<string>, n_files long, publish_time timestamp")
    final = feeds.final_groups(groups)
    assert [r.paths for r in final.collect()] == [["a", "b", "c"]]
    assert "Broadcast" not in _formatted(final)
