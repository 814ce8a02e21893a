"""Catalog and plan of a dataset whose files are added, rewritten and deleted."""

from __future__ import annotations

from samebytes.operators.catalog import ContentCatalog
from samebytes.operators.groups import fingerprint
from samebytes.operators.listing import listed_files
from samebytes.plans.resync import StoredDataset
from samebytes.session import fresh_dir
from tests.helpers import tree


def hashed(spark, spec):
    return fingerprint(listed_files(tree(spark, spec), "/data/trainset"), keep=["modification_time"])


def counts(catalog):
    return sorted((r["first_path"][len("/data/trainset/"):], r["n_files"]) for r in catalog.read().collect())


def test_rewritten_file_counts_under_its_new_content_only(spark):
    catalog = ContentCatalog(fresh_dir(spark, "catalog"), n_buckets=4)
    catalog.create(hashed(spark, "cat/a=X cat/b=X dog/c=Y"))
    for _ in range(2):
        catalog.merge(hashed(spark, "cat/a=Y"))
        assert counts(catalog) == [("cat/a.jpg", 2), ("cat/b.jpg", 1)]
    catalog.merge(hashed(spark, "cat/b=Z"))  # nothing holds X any more
    assert counts(catalog) == [("cat/a.jpg", 2), ("cat/b.jpg", 1)]
    catalog.merge(hashed(spark, "cat/b=Z").limit(0), deleted=hashed(spark, "cat/b=Z"))
    assert counts(catalog) == [("cat/a.jpg", 2)]


def test_sync_reports_changed_decisions_once(spark):
    stored = StoredDataset(fresh_dir(spark, "resync"))
    stored.create(hashed(spark, "cat/a=X cat/b=X cat/c=X dog/d=Y dog/e=Y dog/f=Q"))
    now = hashed(spark, "cat/b=X cat/c=X dog/d=Y dog/e=Z cow/g=Q dog/f=Q")
    name = len("/data/trainset/")
    report = {r["path"][name:-4]: tuple(r)[1:] for r in stored.sync(now).collect()}
    assert report == {
        "cat/a": ("deleted", "keep", None), "cat/b": ("unchanged", "remove", "keep"),
        "dog/d": ("unchanged", "keep", None), "dog/e": ("rewritten", "remove", None),
        "cow/g": ("added", None, "remove"), "dog/f": ("unchanged", None, "remove")}
    plan = {r["path"][name:-4]: r["action"] for r in stored.plan().collect()}
    assert plan == {"cat/b": "keep", "cat/c": "remove", "cow/g": "remove", "dog/f": "remove"}
    assert counts(stored.catalog) == [("cat/b.jpg", 2), ("cow/g.jpg", 2), ("dog/d.jpg", 1), ("dog/e.jpg", 1)]
    assert stored.sync(now).count() == 0
