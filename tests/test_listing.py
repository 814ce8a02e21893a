"""Listing rules, suffixes, labels and the directory source."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from samebytes.functions.paths import file_extension, folder_label
from samebytes.operators import listing as L
from samebytes.sources.directory import scan_directory
from tests.helpers import store, tree

PATHS = {
    "/data/trainset/cat/a.jpg": True,
    "/data/trainset/cat/b.png": True,
    "/data/trainset/dog/a b%.jpg": True,
    "/data/trainset/k=v/x.jpg": True,
    "/data/trainset/cat/notjpg": True,
    "/data/trainset/cat/_u.jpg": True,
    "/data/trainset/cat/.h.jpg": True,
    "/data/trainset/_staging/x.jpg": True,
    "/data/trainset/cat/UP.JPG": False,
    "/data/trainset/cat/n.txt": False,
    "/data/trainset/cat/x.jpg.bak": False,
    "/data/trainset/top.jpg": False,
    "/data/trainset/cat/sub/deep.jpg": False,
    "/data/holdout/cat/a.jpg": False,
    "/data/trainset//x.jpg": False,
}


def test_listed_files(spark):
    files = store(spark, [(p, b"x") for p in PATHS])
    got = {r["path"] for r in L.listed_files(files).collect()}
    assert got == {p for p, ok in PATHS.items() if ok}


def test_empty_suffix_list_keeps_nothing(spark):
    files = store(spark, [(p, b"x") for p in PATHS])
    assert L.listed_files(files, suffixes=[]).count() == 0


def test_every_skipped_file_has_one_reason(spark):
    files = store(spark, [(p, b"x") for p in PATHS])
    skipped = {r["path"]: r["reason"] for r in L.skipped_entries(files).collect()}
    assert skipped["/data/trainset/top.jpg"] == "root_file"
    assert skipped["/data/trainset/cat/sub/deep.jpg"] == "too_deep"
    assert skipped["/data/holdout/cat/a.jpg"] == "other_root"
    assert skipped["/data/trainset/cat/UP.JPG"] == "suffix"
    assert set(skipped) == {p for p, ok in PATHS.items() if not ok}


def test_folder_label_and_extension(spark):
    df = spark.createDataFrame([("/data/trainset/cat/a.jpg",), ("/data/trainset/x.jpg",), ("x.jpg",),
                                ("/d/cat/augmented/a.JPG",), ("/d/c/.x",), ("/d/c/noext",), ("/d/c/end.",)],
                               "path string")
    rows = df.select(folder_label("path").alias("l"), file_extension("path").alias("e")).collect()
    assert [(r["l"], r["e"]) for r in rows] == [
        ("cat", "jpg"), ("trainset", "jpg"), (None, "jpg"), ("augmented", "JPG"), ("c", "x"),
        ("c", ""), ("c", "")]


def test_missing_root_fails(spark):
    files = store(spark, [("/data/holdout/cat/a.jpg", b"x")])
    with pytest.raises(FileNotFoundError):
        L.scan_labeled_files(files)


def test_directory_scan(spark):
    root = tempfile.mkdtemp(prefix="tree-")
    for rel, data in [("cat/a.jpg", b"X"), ("cat/b.png", b"X"), ("dog/a b%.jpg", b"Y"),
                      ("cat/sub/deep.jpg", b"Z"), ("top.jpg", b"T")]:
        full = os.path.join(root, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as fh:
            fh.write(data)
    files = L.listed_files(scan_directory(spark, root), root=root)
    got = sorted(r["path"][len(root):] for r in files.collect())
    assert got == ["/cat/a.jpg", "/cat/b.png", "/dog/a b%.jpg"]
    with pytest.raises(FileNotFoundError):
        scan_directory(spark, os.path.join(root, "top.jpg"))
    assert files.where(F.col("label") == "cat").count() == 2


def test_directory_plan_hashes_only_shared_sizes(spark):
    from samebytes.plans.directory import dedup_directory, hashed_directory
    root = tempfile.mkdtemp(prefix="tree-")
    for rel, data in [("cat/a.jpg", b"SAME"), ("cat/b.jpg", b"SAME"), ("dog/c.jpg", b"SAME"),
                      ("dog/d.jpg", b"DIFF"), ("cat/e.jpg", b"unique size")]:
        full = os.path.join(root, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as fh:
            fh.write(data)
    hashed = {r["path"][len(root):] for r in hashed_directory(spark, root).collect()}
    assert hashed == {"/cat/a.jpg", "/cat/b.jpg", "/dog/c.jpg", "/dog/d.jpg"}
    plan = {r["path"][len(root):]: r["action"] for r in dedup_directory(spark, root).collect()}
    assert plan == {"/cat/a.jpg": "remove", "/cat/b.jpg": "remove", "/dog/c.jpg": "remove"}


def test_watching_a_missing_folder_fails(spark):
    from samebytes.sources.directory import watch_directory
    with pytest.raises(FileNotFoundError):
        watch_directory(spark, os.path.join(tempfile.mkdtemp(prefix="none-"), "absent"))


def test_directory_plan_sees_hidden_and_underscored_files(spark):
    from samebytes.plans.directory import dedup_directory
    root = tempfile.mkdtemp(prefix="complete-")
    for name in ("cat/a.jpg", "cat/b.jpg", "dog/_c.jpg"):
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "wb") as file:
            file.write(b"the same bytes")
    for start in (root, f"file://{root}"):
        plan = {r["path"][len(root):]: r["action"] for r in dedup_directory(spark, start).collect()}
        assert plan == {"/cat/a.jpg": "remove", "/cat/b.jpg": "remove", "/dog/_c.jpg": "remove"}
    with pytest.raises(ValueError):
        dedup_directory(spark, "store://bucket/trainset")


def test_messages_hold_one_json_object(spark):
    """Texts made up for this test: only whole JSON objects are accepted."""
    from samebytes.functions.announcements import parse_announcements
    texts = ['{"fileName":"/a/b"}', ' {"fileName":"/a/b"} ', '{"fileName":"/a/b"} trailing', '{"fileName":"/a/b"}{"x":1}',
             '{"fileName":"/a/b"},{"x":1}', '{"fileName":"/a/b"},"end of message"', '{"x":1,"x":2,"fileName":"/a/b"}', "", "[]"]
    rows = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "i int, record_value binary")
    found = {r["i"]: r["reason"] for r in parse_announcements(rows).collect()}
    assert found == {0: None, 1: None, 2: "bad_json", 3: "bad_json", 4: "bad_json", 5: "bad_json", 6: None, 7: "bad_json", 8: "bad_json"}


def test_summary_is_published_after_the_delay_with_running_queries(spark):
    import time

    from samebytes.streaming import jobs

    class Running:
        def awaitTermination(self, timeout=None):
            assert timeout is not None and timeout > 0
            time.sleep(timeout)

    out = tempfile.mkdtemp(prefix="summary-")
    started = time.monotonic()
    jobs.publish_summary_after(spark, [Running()] * 4, out, 1.0, "run", started)
    assert time.monotonic() - started >= 1.0
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{out}/summary_channel").count() == 1


def test_watched_folder_plans_empty_and_hidden_files(spark):
    from samebytes.session import fresh_dir
    from samebytes.sources.directory import watch_directory
    from samebytes.streaming import jobs
    root, out = tempfile.mkdtemp(prefix="watched-"), fresh_dir(spark, "watched_plan")
    stages = jobs.stream_removal_plan(watch_directory(spark, root), out, root=root)
    for landing in ({"cat/a.jpg": b"SAME", "cat/_b.jpg": b"SAME", "cat/e.jpg": b""}, {"_dog/.c.jpg": b"SAME", "cat/f.jpg": b""}, {}):
        for rel, data in landing.items():
            os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
            with open(os.path.join(root, rel), "wb") as fh:
                fh.write(data)
        jobs.run_stages(stages)
    plan = {r["path"][len(root) + 1:]: r["action"] for r in jobs.read_plan(spark, out).collect()}
    assert plan == {"cat/a.jpg": "remove", "cat/_b.jpg": "remove", "_dog/.c.jpg": "remove", "cat/e.jpg": "keep", "cat/f.jpg": "remove"}


def test_path_supplied_twice_is_no_duplicate(spark):
    from samebytes.operators.groups import duplicate_groups, fingerprint, size_buckets

    files = L.listed_files(tree(spark, "cat/a=X cat/a=X cat/b=YY cat/c=YY cat/b=YY"))
    assert [(r["size"], r["n_files"]) for r in size_buckets(files).orderBy("size").collect()] == [(1, 1), (2, 2)]
    assert [r["n_files"] for r in duplicate_groups(fingerprint(files)).collect()] == [2]


def test_failing_mount_fails_the_job(spark):
    from samebytes.sources.directory import hash_files

    folder = tempfile.mkdtemp(prefix="mount-test-")
    os.symlink("loop", f"{folder}/loop")  # opening it fails with an error that is neither "missing" nor "forbidden"
    missing = hash_files(spark.createDataFrame([("gone", 1)], "path string, size bigint"), folder).first()
    assert not missing["readable"]
    with pytest.raises(Exception, match="loop"):
        hash_files(spark.createDataFrame([("loop", 1)], "path string, size bigint"), folder).collect()
