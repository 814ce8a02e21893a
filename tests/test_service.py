"""The service on real folders: restarts, files that are still being written, and the timed summary."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from samebytes.operators.feeds import removal_summaries
from samebytes.plans.publishing import publish_manifest
from samebytes.sources.channels import read_channel
from samebytes.sources.directory import watch_directory
from samebytes.streaming import jobs, service


def write(root, files):
    """files: 'label/name' -> content."""
    for name, content in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as file:
            file.write(content)


def test_service_runs_and_resumes(spark):
    base = tempfile.mkdtemp(prefix="service-test-")
    root = f"{base}/trainset"
    write(root, {"cat/a.jpg": b"same", "cat/b.jpg": b"same", "cat/p|q.jpg": b"", "dog/_c.jpg": b"", "dog/d.jpg": b"alone here",
                 "dog/e.txt": b"same", "cat/f.jpg": b"else"})
    config = service.ServiceConfig(root, f"{base}/out", delay_s=0)
    row = service.run_dedup_service(spark, config).first()
    assert (row.n_announced, row.n_groups, row.n_remove, row.n_summaries) == (6, 2, 3, 1)
    assert 0 <= row.published_total <= 3
    write(root, {"dog/g.jpg": b"same"})
    row = service.run_dedup_service(spark, config).first()
    assert (row.n_announced, row.n_groups, row.n_remove, row.n_summaries) == (7, 2, 5, 1)
    assert 3 <= row.published_total <= 5
    assert len(removal_summaries(read_channel(spark, f"{base}/out/summary_channel")).collect()) == 2
    assert os.path.getsize(f"{root}/dog/d.jpg") == 10
    with pytest.raises(FileNotFoundError):
        service.run_dedup_service(spark, service.ServiceConfig(f"{root}/cat/a.jpg", f"{base}/other", delay_s=0))


def test_summary_comes_once_also_after_a_restart(spark):
    base = tempfile.mkdtemp(prefix="summary-test-")
    stage = service.summary_stage(spark, base, f"{base}/channel")
    spark.createDataFrame([(0, 7)], "batch_id bigint, n_remove bigint").write.parquet(f"{base}/totals/batch=0")
    service.schedule_summary(spark, base, "run-1", delay_s=15)
    query = stage()
    while not query.lastProgress:  # its batches never end, as time goes on without input too
        time.sleep(0.2)
    query.stop()
    assert read_channel(spark, f"{base}/channel").count() == 0
    for run in ("again", "and again"):
        query, until = stage(), time.monotonic() + (30 if run == "again" else 3)
        while time.monotonic() < until and (run != "again" or not read_channel(spark, f"{base}/channel").count()):
            time.sleep(0.5)
        query.stop()
    assert [r.n_remove for r in removal_summaries(read_channel(spark, f"{base}/channel")).collect()] == [7]


def test_rewritten_files_change_their_group(spark):
    base = tempfile.mkdtemp(prefix="live-test-")
    names = ["cat/a.jpg", "cat/b.jpg", "dog/c.jpg", "dog/d.jpg"]
    stages = None
    # c and d are half-written at first; a is gone at last and b joins the others.
    for contents in ({"cat/a.jpg": b"xx", "cat/b.jpg": b"xx", "dog/c.jpg": b"", "dog/d.jpg": b""},
                     {"dog/c.jpg": b"yyyy", "dog/d.jpg": b"yyyy"}, {"cat/b.jpg": b"yyyy"}):
        write(base, contents)
        if len(contents) == 1:
            os.rename(f"{base}/cat/a.jpg", f"{base}/cat/moved.jpg")
        publish_manifest(spark.createDataFrame([(n.split("/")[0], n) for n in names], "label string, path string"), f"{base}/manifest")
        stages = stages or service.detection_on_live_files(service.channel_stream(spark, f"{base}/manifest"), f"{base}/out", f"{base}/groups", mount=base)
        jobs.run_stages(stages)
    found = [(r["size"], r.paths) for r in service.read_live_groups(spark, f"{base}/out").collect()]
    assert found == [(4, ["cat/b.jpg", "dog/c.jpg", "dog/d.jpg"])]
    sent = sorted(bytes(r.record_value).decode() for r in read_channel(spark, f"{base}/groups").collect())
    assert sent == ["cat/a.jpg|cat/b.jpg", "cat/b.jpg|dog/c.jpg|dog/d.jpg", "dog/c.jpg|dog/d.jpg", "dog/c.jpg|dog/d.jpg"]


def test_files_are_opened_once_their_size_is_shared(spark):
    base = tempfile.mkdtemp(prefix="watch-test-")
    root, opened = f"{base}/trainset", []
    for files in ({"cat/a.jpg": b"12", "cat/b.jpg": b"123"}, {"dog/c.jpg": b"ab"}, {"dog/d.jpg": b"cd", "dog/e.jpg": b"1234"}):
        write(root, files)
        query = (watch_directory(spark, root).writeStream.option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True)
                 .format("parquet").start(f"{base}/opened"))
        query.awaitTermination()
        now = sorted(os.path.basename(r.path) for r in spark.read.parquet(f"{base}/opened").collect())
        opened.append(now)
    assert opened == [[], ["a.jpg", "c.jpg"], ["a.jpg", "c.jpg", "d.jpg"]]
