"""Streaming jobs on hand-made arrivals, restarted before every micro-batch."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from samebytes.streaming import jobs as J
from samebytes.streaming.sources import store_stream
from tests.helpers import tree

# All files hold the same bytes; the kept file and the running total after
# each batch.
BATCHES = [("cat/b=X cat/c=X", 1), ("cat/a=X", 2), ("cat/b=X", 2), ("dog/d=X", 4)]


def test_running_total_and_plan_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    src, out_total, out_plan = f"{base}/src", f"{base}/total", f"{base}/plan"
    totals = []
    total_stages = plan_stages = None
    for spec, _ in BATCHES:
        tree(spark, spec).coalesce(1).write.mode("append").parquet(src)
        if total_stages is None:
            total_stages = J.stream_removal_total(store_stream(spark, src), out_total)
            plan_stages = J.stream_removal_plan(store_stream(spark, src), out_plan)
        J.run_stages(total_stages)
        J.run_stages(plan_stages)
        totals.append(J.read_total(spark, out_total).first()["n_remove"])
    assert totals == [n for _, n in BATCHES]
    plan = {r["path"].split("/")[-1]: (r["verdict"], r["action"]) for r in J.read_plan(spark, out_plan).collect()}
    assert plan == {f"{x}.jpg": ("cross_class", "remove") for x in "abcd"}
    groups = J.read_groups(spark, out_total).collect()
    assert [r["n_files"] for r in groups] == [4]


def test_size_buckets_count_a_file_once(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    src, out = f"{base}/src", f"{base}/out"
    stages = None
    for spec in ["cat/a=XX cat/b=YY", "cat/a=XX dog/c=Z", "dog/d=W"]:
        tree(spark, spec).coalesce(1).write.mode("append").parquet(src)
        stages = stages or J.stream_size_buckets(store_stream(spark, src), out)
        J.run_stages(stages)
    rows = J.read_size_buckets(spark, out).orderBy("size").collect()
    assert [(r["size"], r["n_files"]) for r in rows] == [(1, 2), (2, 2)]


def test_empty_stream_total_is_zero(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    src = f"{base}/src"
    tree(spark, "cat/a=X").limit(0).write.parquet(src)
    J.run_stages(J.stream_removal_total(store_stream(spark, src), f"{base}/out"))
    assert J.read_total(spark, f"{base}/out").first()["n_remove"] == 0
    assert J.read_groups(spark, f"{base}/out").where(F.col("n_files") > 0).count() == 0


def test_summary_once_after_delay_while_counting_goes_on(spark):
    import struct

    from samebytes.sources.channels import read_channel
    from samebytes.streaming.sources import records_stream
    from tests.helpers import records

    base = tempfile.mkdtemp(prefix="stream-test-")
    src, out = f"{base}/src", f"{base}/out"
    key = struct.pack(">q", 1)
    records(spark, [(key, b"/d/cat/a|/d/cat/b", 0, 0)]).write.parquet(f"{src}/part=0")
    trigger = {"processingTime": "1 second"}
    queries = J.run_stages(J.remove_duplicates_stream(records_stream(spark, src), out, trigger), trigger)
    try:
        queries[0].processAllAvailable()
        J.publish_summary_after(spark, queries, out, delay_s=0.5, run_id="run-1")
        records(spark, [(key, b"/d/cat/c|/d/dog/d", 0, 1)]).write.parquet(f"{src}/part=1")
        queries[0].processAllAvailable()
        assert J.read_total(spark, out).first()["n_remove"] == 3
    finally:
        for q in queries:
            q.stop()
    summary = read_channel(spark, f"{out}/summary_channel").collect()
    assert [bytes(r["record_value"]) for r in summary] == [struct.pack(">i", 1)]
    assert [bytes(r["record_key"]) for r in summary] == [struct.pack(">i", 0)]
