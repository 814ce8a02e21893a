"""Properties of the policy on generated file sets."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from samebytes.operators import groups as G
from samebytes.operators import policy as P
from samebytes.operators.listing import listed_files
from tests.helpers import store

LABELS = ["cat", "Cat", "dog", "k=v", "traffic light"]
CONTENTS = [b"", b"A", b"B", b"AB", b"BA", None]

file_sets = st.dictionaries(
    keys=st.tuples(st.sampled_from(LABELS), st.integers(0, 30)),
    values=st.sampled_from(CONTENTS), min_size=0, max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files=file_sets)
def test_policy_properties(spark, files):
    rows = [(f"/data/trainset/{label}/f{i}.jpg", content) for (label, i), content in files.items()]
    hashed = G.fingerprint(listed_files(store(spark, rows)))
    plan = P.removal_plan(hashed).collect()

    # Expected from first principles, in Python.
    by_content = {}
    for (label, i), content in files.items():
        if content is not None:
            by_content.setdefault(content, []).append((f"/data/trainset/{label}/f{i}.jpg", label))
    expected = {}
    for members in by_content.values():
        if len(members) < 2:
            continue
        labels = {lb for _, lb in members}
        keeper = min(p.encode() for p, _ in members).decode()
        for p, _ in members:
            expected[p] = "keep" if len(labels) == 1 and p == keeper else "remove"
    assert {r["path"]: r["action"] for r in plan} == expected

    per_group = {}
    for r in plan:
        per_group.setdefault(r["content_hash"], []).append(r)
    for members in per_group.values():
        keeps = sum(r["action"] == "keep" for r in members)
        assert keeps == (1 if members[0]["verdict"] == "same_class" else 0)
    assert len({r["path"] for r in plan}) == len(plan)

    removed = [r["path"] for r in plan if r["action"] == "remove"]
    survivors = hashed.where(~F.col("path").isin(removed)) if removed else hashed
    assert P.removal_plan(survivors).where(F.col("action") == "remove").count() == 0


records_sets = st.lists(
    st.tuples(st.sampled_from([4, 8]), st.sets(st.sampled_from(list("abcdefg")), min_size=1, max_size=5)),
    min_size=0, max_size=12)


def _group_frame(spark, recs):
    import struct

    from tests.helpers import records
    rows = [(struct.pack(">q", size), "|".join(sorted(members)).encode(), 0, i)
            for i, (size, members) in enumerate(recs)]
    from samebytes.operators.feeds import accepted_groups
    return accepted_groups(records(spark, rows))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(recs=records_sets)
def test_final_groups_are_the_maximal_sets(spark, recs):
    from samebytes.operators.feeds import final_groups
    got = sorted((r["size"], tuple(r["paths"])) for r in final_groups(_group_frame(spark, recs)).collect())
    distinct = {(size, frozenset(m)) for size, m in recs}
    want = sorted((size, tuple(sorted(m))) for size, m in distinct
                  if not any(s2 == size and m < m2 for s2, m2 in distinct))
    assert got == want


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(recs=records_sets)
def test_connected_groups_are_the_components(spark, recs):
    from samebytes.operators.feeds import connected_groups
    got = sorted(tuple(r["paths"]) for r in connected_groups(_group_frame(spark, recs)).collect())
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for _, members in recs:
        members = sorted(members)
        for p in members[1:]:
            parent[find(p)] = find(members[0])
    clusters = {}
    for _, members in recs:
        if len(members) > 1:
            for p in members:
                clusters.setdefault(find(p), set()).add(p)
    assert got == sorted(tuple(sorted(c)) for c in clusters.values())
