"""Small store and channel frames built inside the tests."""

from __future__ import annotations

import datetime as dt

from samebytes.sources.tables import RECORD_SCHEMA, STORE_SCHEMA

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def store(spark, files):
    """files: list of (path, content bytes or None[, length]) under any root."""
    rows = []
    for i, f in enumerate(files):
        path, content = f[0], f[1]
        length = f[2] if len(f) > 2 else (len(content) if content is not None else 7)
        rows.append((path, T0 + dt.timedelta(minutes=i), length, content))
    return spark.createDataFrame(rows, STORE_SCHEMA)


def tree(spark, spec, root="/data/trainset"):
    """spec like 'cat/a=X cat/b=X dog/c=Y': files <root>/<label>/<name>.jpg with content."""
    files = []
    for item in spec.split():
        name, content = item.split("=", 1)
        files.append((f"{root}/{name}.jpg", content.encode()))
    return store(spark, files)


def records(spark, rows, topic="t"):
    """rows: list of (key bytes, value bytes, partition, offset[, seconds])."""
    out = []
    for r in rows:
        secs = r[4] if len(r) > 4 else r[3]
        out.append((r[0], r[1], topic, r[2], r[3], T0 + dt.timedelta(seconds=secs)))
    return spark.createDataFrame(out, RECORD_SCHEMA)
