"""Every job that has answer SQL beside it, compared with DuckDB."""

from __future__ import annotations

import os

import pytest

from samebytes.plans import channels, dataset, export, reports
from tests.compare import assert_same, duckdb_views

SHARED = {"LISTED_FILES_SQL", "GROUPS_SQL", "ACCEPTED_SQL", "GROUP_RECORDS_SQL", "ANNOUNCED_FILES_SQL"}


def _pairs():
    for module in (dataset, channels, reports, export):
        for name in sorted(dir(module)):
            if name.endswith("_SQL") and name not in SHARED:
                yield pytest.param(module, name[:-4].lower(), getattr(module, name),
                                   id=name[:-4].lower())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duckdb_views(path)


@pytest.mark.parametrize("module,job,sql", list(_pairs()))
def test_job_matches_sql(spark, tables, module, job, sql):
    path, con = tables
    assert_same(getattr(module, job)(spark, path), con, sql)


def test_announce_uses_fresh_uuid_keys(spark, tiny_dir):
    import re
    df = dataset.scan_and_announce_files(spark, tiny_dir)
    rows = df.collect()
    keys = [r["record_key"] for r in rows]
    assert len(set(keys)) == len(keys) > 0
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", k) for k in keys)
    con = duckdb_views(tiny_dir)
    want = sorted(con.execute(dataset.ANNOUNCED_FILES_SQL).fetchall())
    assert sorted((r["main_class"], r["file_name"]) for r in rows) == want
    again = dataset.scan_and_announce_files(spark, tiny_dir).collect()
    assert not set(keys) & {r["record_key"] for r in again}


def test_manifest_round_trip(spark):
    import tempfile

    from samebytes.operators.manifest import accepted_announcements
    from samebytes.plans.publishing import publish_manifest
    from samebytes.sources.channels import read_channel

    rows = [("cat", "/data/trainset/cat/a.jpg"), ("k=v", "/data/trainset/k=v/x|y.jpg"),
            ("traffic light", "/data/trainset/traffic light/scan%20 1.png"),
            ("café_table", "/data/trainset/café_table/ñandú_фото.jpg"), (None, "/x.jpg"),
            ("q", '/data/trainset/q/"quoted"\\name.jpg')]
    files = spark.createDataFrame(rows, "label string, path string")
    folder = tempfile.mkdtemp(prefix="manifest-") + "/channel"
    publish_manifest(files, folder)
    back = accepted_announcements(read_channel(spark, folder)).select("label", "path").collect()
    assert sorted(back, key=repr) == sorted([tuple(r) for r in rows], key=repr)
    keys = [r["record_key"] for r in read_channel(spark, folder).collect()]
    assert len(set(keys)) == len(rows)


def test_exported_tree_holds_the_survivors(spark, tiny_dir):
    import tempfile

    out = tempfile.mkdtemp(prefix="export-test-") + "/new"
    rows = export.export_clean_dataset(spark, tiny_dir, out).collect()
    found = {os.path.relpath(os.path.join(folder, name), f"{out}/files") for folder, _, names in os.walk(f"{out}/files") for name in names}
    assert found == {"/".join(r["path"].split("/")[-2:]) for r in rows if r["outcome"] == "written"}
    hashes = [r["written_hash"] for r in rows if r["outcome"] == "written"]
    assert len(set(hashes)) == len(hashes) > 0 and not os.listdir(f"{out}/unfinished")
