"""The removal policy on hand-made file sets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from samebytes.operators import groups as G
from samebytes.operators import policy as P
from samebytes.operators.listing import listed_files
from tests.helpers import store, tree

CASES = [
    ("same class", "cat/a=X cat/b=X cat/c=X", 1, 2),
    ("cross class", "cat/a=X dog/b=X", 1, 2),
    ("no majority vote", "cat/a=X cat/b=X dog/c=X", 1, 3),
    ("same size, different bytes", "cat/a=X cat/b=Y", 0, 0),
    ("mismatch between copies", "cat/a=X cat/b=Y cat/c=X", 1, 1),
    ("two groups of one size", "cat/a=X cat/b=X dog/c=Y dog/d=Y", 2, 2),
    ("labels differ by case", "Dog/a=X dog/b=X", 1, 2),
]


def _plan(spark, files):
    hashed = G.fingerprint(listed_files(files))
    stats = G.group_stats(hashed)
    return hashed, stats, P.removal_plan(hashed, stats)


@pytest.mark.parametrize("name,spec,n_groups,n_removed", CASES, ids=[c[0] for c in CASES])
def test_policy_cases(spark, name, spec, n_groups, n_removed):
    hashed, stats, plan = _plan(spark, tree(spark, spec))
    assert stats.count() == n_groups
    assert plan.where(F.col("action") == "remove").count() == n_removed
    assert P.removal_total_from_stats(stats).first()["n_remove"] == n_removed


def test_keeper_is_smallest_path(spark):
    _, _, plan = _plan(spark, tree(spark, "cat/b=X cat/a=X cat/c=X"))
    kept = [r["path"] for r in plan.where(F.col("action") == "keep").collect()]
    assert kept == ["/data/trainset/cat/a.jpg"]


def test_empty_files_group_and_unreadable_files_do_not(spark):
    files = store(spark, [("/data/trainset/cat/a.jpg", b""), ("/data/trainset/cat/b.jpg", b""),
                          ("/data/trainset/cat/c.jpg", None, 5), ("/data/trainset/cat/d.jpg", None, 5)])
    hashed, stats, plan = _plan(spark, files)
    rows = G.duplicate_groups(hashed).collect()
    assert [(r["size"], r["n_files"]) for r in rows] == [(0, 2)]
    assert plan.where(F.col("action") == "remove").count() == 1


def test_no_input(spark):
    _, stats, plan = _plan(spark, tree(spark, "cat/a=X").limit(0))
    assert plan.count() == 0
    assert P.removal_total_from_stats(stats).first()["n_remove"] == 0


def test_hot_group_split_gives_same_plan(spark):
    files = tree(spark, " ".join(f"l{i % 3}/f{i}=SAME" for i in range(40)) + " cat/x=A cat/y=A")
    hashed = G.fingerprint(listed_files(files))
    stats = G.group_stats(hashed)
    from samebytes.operators.skew import join_group_stats
    members = hashed.select("path", "label", "size", "content_hash")
    plain = members.join(stats, G.GROUP_KEY)
    split = join_group_stats(members, stats, G.GROUP_KEY, hot_rows=10)
    key = ["path", "n_files", "n_labels", "keeper"]
    assert sorted(plain.select(*key).collect()) == sorted(split.select(*key).collect())


def test_rerun_on_survivors_marks_nothing(spark):
    hashed, _, plan = _plan(spark, tree(spark, "cat/a=X cat/b=X dog/c=X dog/d=Y dog/e=Y k=v/f=Z"))
    survivors = hashed.join(plan.where(F.col("action") == "remove").select("path"), "path", "left_anti")
    assert P.removal_plan(survivors).where(F.col("action") == "remove").count() == 0


def test_classify_counts_labels_and_verdicts(spark):
    hashed, _, _ = _plan(spark, tree(spark, "cat/a=X dog/b=X cat/c=Y cat/d=Y"))
    rows = {r["n_labels"]: r["verdict"] for r in P.classify_groups(G.duplicate_groups(hashed)).collect()}
    assert rows == {1: "same_class", 2: "cross_class"}


def test_verified_groups_compare_bytes(spark):
    files = listed_files(tree(spark, "cat/a=X cat/b=X cat/c=Y"))
    rows = G.verified_duplicate_groups(files).collect()
    assert [r["paths"] for r in rows] == [["/data/trainset/cat/a.jpg", "/data/trainset/cat/b.jpg"]]


def test_hot_split_semi_join(spark):
    files = tree(spark, " ".join(f"c{i % 4}/f{i}=S{i % 3}" for i in range(30)) + " dog/u=UNIQUE1")
    listed = listed_files(files).select("path", "size")
    shared = G.shared_sizes(listed)
    from samebytes.operators.skew import join_group_stats
    plain = listed.join(shared.select("size"), "size", "left_semi")
    split = join_group_stats(listed, shared, ["size"], hot_rows=5, how="left_semi")
    assert sorted(plain.select("path").collect()) == sorted(split.select("path").collect())
    assert split.count() == 30


def test_verified_groups_without_key_broadcast(spark):
    files = listed_files(tree(spark, "cat/a=X cat/b=X dog/c=X cat/d=Y cat/e=Z dog/f=Z cat/g=W"))
    for bound in (0, 1, 1000):
        rows = sorted((r["size"], tuple(r["paths"])) for r in G.verified_duplicate_groups(files, bound).collect())
        assert [len(p) for _, p in rows] == [3, 2]


def test_verified_plan_separates_colliding_digests(spark):
    # A made-up digest that gives every content the same value, so each size
    # is one digest group and only the byte check can tell the copies apart.
    def colliding(content):
        return F.sha2(F.lit("same"), 256)

    files = listed_files(tree(spark, "cat/a=XX cat/b=XX dog/c=YY cat/d=ZZ cat/e=ZZ cat/f=Q"))
    plan = {r["path"].split("/")[-1]: r["action"]
            for r in P.verified_removal_plan(files, digest=colliding).collect()}
    assert plan == {"a.jpg": "keep", "b.jpg": "remove", "d.jpg": "keep", "e.jpg": "remove"}
    naive = P.removal_plan(G.fingerprint(files, digest=colliding))
    assert naive.where(F.col("action") == "remove").count() == 5


def test_verified_plan_equals_digest_plan_without_collisions(spark):
    files = listed_files(tree(spark, "cat/a=X cat/b=X dog/c=X cat/d=Y cat/e=Y k=v/f=Z"))
    key = ["path", "verdict", "action"]
    got = sorted(P.verified_removal_plan(files).select(*key).collect())
    want = sorted(P.removal_plan(G.fingerprint(files)).select(*key).collect())
    assert got == want
