"""Stream jobs in a session that the caller made, with Spark's own default for stream state."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pytest
from pyspark import cloudpickle

from samebytes.functions.paths import folder_label
from samebytes.plans.publishing import publish_manifest
from samebytes.session import STATE_STORE
from samebytes.sources.directory import watch_directory
from samebytes.streaming import jobs as J
from samebytes.streaming import service
from samebytes.streaming.sources import records_stream, store_stream
from samebytes.streaming.state import GroupChanges
from tests.helpers import tree

DEFAULT_STATE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
FILES = "cat/a=X cat/b=X dog/c=Y"


@pytest.fixture
def plain(spark):
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, DEFAULT_STATE)
    yield spark
    kept = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, before)
    assert kept == DEFAULT_STATE


@pytest.fixture
def base():
    return tempfile.mkdtemp(prefix="plain-test-")


def store_job(spark, base, job):
    """Run a job over ``FILES``; returns its output folder."""
    tree(spark, FILES).coalesce(1).write.parquet(f"{base}/src")
    J.run_stages(job(store_stream(spark, f"{base}/src"), f"{base}/out"))
    return f"{base}/out"


def manifest_job(spark, base, job):
    """Run a job over the announcements of ``FILES``; returns its output folder."""
    files = tree(spark, FILES)
    publish_manifest(files.select(folder_label("path").alias("label"), "path"), f"{base}/manifest")
    J.run_stages(job(records_stream(spark, f"{base}/manifest"), J.build_store_index(files, f"{base}/index"), f"{base}/out"))
    return f"{base}/out"


def real_files(base):
    """``FILES`` on disk; returns their folder."""
    for name, content in (item.split("=") for item in FILES.split()):
        os.makedirs(f"{base}/files/{name.split('/')[0]}", exist_ok=True)
        with open(f"{base}/files/{name}.jpg", "w") as file:
            file.write(content)
    return f"{base}/files"


def test_state_processors_travel_whole():
    read = "import sys; sys.modules['samebytes'] = None; from pyspark import cloudpickle; print(cloudpickle.load(sys.stdin.buffer).keys)"
    done = subprocess.run([sys.executable, "-c", read], input=cloudpickle.dumps(GroupChanges(["size"])), capture_output=True, check=True)
    assert done.stdout.strip() == b"['size']"


def test_detection_and_removal(plain, base):
    assert J.read_total(plain, manifest_job(plain, base, J.dedup_stream_end_to_end)).first()["n_remove"] == 1


def test_live_files(plain, base):
    root = real_files(base)
    names = [("cat", "cat/a.jpg"), ("cat", "cat/b.jpg"), ("dog", "dog/c.jpg")]
    publish_manifest(plain.createDataFrame(names, "label string, path string"), f"{base}/manifest")
    records = service.channel_stream(plain, f"{base}/manifest")
    J.run_stages(service.detection_on_live_files(records, f"{base}/out", f"{base}/groups", mount=root))
    assert [r.paths for r in service.read_live_groups(plain, f"{base}/out").collect()] == [["cat/a.jpg", "cat/b.jpg"]]


def test_detection_from_announcements(plain, base):
    assert [r.n_files for r in J.read_groups(plain, manifest_job(plain, base, J.detect_duplicates_stream)).collect()] == [2]


def test_service(plain, base):
    row = service.run_dedup_service(plain, service.ServiceConfig(real_files(base), f"{base}/out", delay_s=0)).first()
    assert (row.n_announced, row.n_groups, row.n_remove, row.n_summaries) == (3, 1, 1, 1)


def test_class_counts(plain, base):
    rows = J.read_class_counts(plain, store_job(plain, base, J.stream_class_removal_counts)).collect()
    assert [tuple(r) for r in rows] == [("cat", 1)]


def test_groups(plain, base):
    assert [r.n_files for r in J.read_groups(plain, store_job(plain, base, J.stream_duplicate_groups)).collect()] == [2]


def test_plan(plain, base):
    rows = J.read_plan(plain, store_job(plain, base, J.stream_removal_plan)).orderBy("path").collect()
    assert [r.action for r in rows] == ["keep", "remove"]


def test_plan_of_a_watched_folder(plain, base):
    root = real_files(base)
    J.run_stages(J.stream_removal_plan(watch_directory(plain, root), f"{base}/out", root=root))
    assert sorted(r.action for r in J.read_plan(plain, f"{base}/out").collect()) == ["keep", "remove"]


def test_total(plain, base):
    assert J.read_total(plain, store_job(plain, base, J.stream_removal_total)).first()["n_remove"] == 1


def test_size_buckets(plain, base):
    assert [r.n_files for r in J.read_size_buckets(plain, store_job(plain, base, J.stream_size_buckets)).collect()] == [3]
