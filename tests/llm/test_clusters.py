"""Centroid clustering against a plain version in Python integers."""

from __future__ import annotations

import hashlib
import random
from math import floor, inf, nan

import pytest

from samebytes.llm.clusters import clustered


def plain(rows, width, clusters, rounds, scale=64):
    kept = [(i, v, [floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and x not in (inf, -inf) and x == x for x in v)]
    key = lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1])
    centroids = [v for _, _, v in sorted((r for r in kept if r[0] is not None), key=key)[:clusters]]

    def assign():
        return [min((sum((x - y) ** 2 for x, y in zip(v, c, strict=True)), n) for n, c in enumerate(centroids)) for _, _, v in kept]
    for _ in range(rounds):
        own = [[v for (_, _, v), (_, n) in zip(kept, assign(), strict=True) if n == m] for m in range(len(centroids))]
        centroids = [[sum(x) // len(vs) for x in zip(*vs, strict=True)] if vs else c for vs, c in zip(own, centroids, strict=True)]
    found, top = assign(), 2**63 - 1
    sums = [sum(d for d, n in found if n == m) for m in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, n, min(d, top), min(sums[n], top), min(sum(sums), top), digest[n]) for (i, _, _), (d, n) in zip(kept, found, strict=True)]


def as_rows(frame):
    return sorted(((r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid_sha256) for r in frame.collect()), key=repr)


@pytest.mark.parametrize("huge", [False, True])
def test_clusters_equal_the_plain_version(spark, huge):
    pick = random.Random(11)
    rows = [(i, [round(pick.uniform(-1, 1), 2) for _ in range(6)]) for i in range(300)]
    rows += [(7, rows[7][1]), (8, rows[9][1]), (None, rows[3][1]), (500, None), (501, [1.0] * 5), (502, [None] + [0.0] * 5),
             (503, [nan] * 6), (504, [inf] + [0.0] * 5), (505, []), (506, [0.0] * 6), (507, [-0.0] * 6)]
    rows += [(600 + i, [1e30 * i, -3e18, 1.7e9, 0.5, 2.0**27, -1.0]) for i in range(3)] * huge
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string").repartition(3)
    assert as_rows(clustered(frame, width=6, clusters=5)) == sorted(plain(rows, 6, 5, 3), key=repr)


def test_few_vectors_and_none(spark):
    frame = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], "vec_id long, embedding array<float>")
    assert {(r.cluster, r.distance) for r in clustered(frame, width=2).collect()} == {(0, 0)}
    assert clustered(frame.where("false"), width=2).count() == clustered(frame, width=3).count() == 0
