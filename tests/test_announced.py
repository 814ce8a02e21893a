"""Announced files sized and compared on a real mount."""

from __future__ import annotations

import json
import os
import tempfile

from samebytes.plans.directory import dedup_announced
from tests.helpers import records


def test_announced_files_are_compared_on_the_mount(spark):
    mount, out = tempfile.mkdtemp(prefix="mount-"), tempfile.mkdtemp(prefix="announced-")
    for name, content in {"cat/a": b"X", "cat/b": b"X", "cat/c": b"Q", "dog/_d": b"", "cow/e": b"", "dog/unannounced": b"Q"}.items():
        os.makedirs(os.path.dirname(f"{mount}/d/{name}"), exist_ok=True)
        with open(f"{mount}/d/{name}", "wb") as file:
            file.write(content)
    # Made-up announcements: one comes twice, and some name a missing file, a folder or nothing.
    named = ["/d/cat/a", "/d/cat/b", "/d/cat/b", "/d/cat/c", "/d/dog/_d", "/d/cow/e", "/d/cat/gone", "/d/cat", "/d/" + "n" * 300]
    values = [json.dumps({"mainClass": "x", "fileName": n}).encode() for n in named] + [b"{bad"]
    found = dedup_announced(records(spark, [(b"k", v, 0, i) for i, v in enumerate(values)]), mount, out)
    assert {r["path"]: (r["size"], r["readable"], r["label"], r["verdict"], r["action"]) for r in found.collect()} == {
        "/d/cat/a": (1, True, "cat", "same_class", "keep"), "/d/cat/b": (1, True, "cat", "same_class", "remove"),
        "/d/cat/c": (1, True, "cat", None, None), "/d/dog/_d": (0, True, "dog", "cross_class", "remove"),
        "/d/cow/e": (0, True, "cow", "cross_class", "remove"), "/d/cat/gone": (0, False, "cat", None, None),
        "/d/cat": (0, False, "d", None, None), "/d/" + "n" * 300: (0, False, "d", None, None)}
    assert found.count() == 8
    assert [r["raw_value"] for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["{bad"]
    totals = spark.read.option("recursiveFileLookup", "true").parquet(f"{out}/summary").collect()
    assert [int.from_bytes(r["record_value"], "big") for r in totals] == [3]
