"""The command-line runner."""

from __future__ import annotations

import contextlib
import io
import tempfile

from samebytes.__main__ import main


def test_lists_jobs():
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        main(["--list"])
    names = [line.split()[0] for line in buf.getvalue().splitlines() if line.strip()]
    for job in ("dedup_dataset", "feed_final_groups", "dedup_directory", "verified_removal_plan"):
        assert job in names


def test_runs_a_job_into_a_folder(spark, tiny_dir):
    out = tempfile.mkdtemp(prefix="cli-") + "/total"
    main(["removal_total", tiny_dir, "--out", out])
    assert spark.read.parquet(out).columns == ["n_remove"]


def test_runs_the_directory_job(spark):
    import os
    root = tempfile.mkdtemp(prefix="cli-tree-")
    for rel in ("cat/a.jpg", "dog/b.jpg"):
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "wb") as fh:
            fh.write(b"SAME")
    out = tempfile.mkdtemp(prefix="cli-") + "/plan"
    main(["dedup_directory", root, "--out", out])
    rows = spark.read.parquet(out).collect()
    assert sorted(r["action"] for r in rows) == ["remove", "remove"]
