"""Progress reports of a removal stream, shared channel folders, and the channel archive."""

from __future__ import annotations

import struct
import tempfile
import time

from pyspark.sql import functions as F

from samebytes.operators.archive import archive_messages, delivery_report
from samebytes.sources.channels import publish, read_channel
from samebytes.streaming.jobs import run_stages, start_query
from samebytes.streaming.progress import COUNTS, ProgressListener, read_progress, stream_removal_progress
from samebytes.streaming.sources import records_stream
from tests.helpers import records

KEY = struct.pack(">q", 1)


def test_reports_continue_after_a_restart(spark):
    base = tempfile.mkdtemp(prefix="progress-test-")
    src, out = f"{base}/src", f"{base}/out"
    arrivals = [([(KEY, b"/d/cat/a|/d/cat/b", 0, 0), (KEY, b"|", 0, 1)], (1, 0, 1, 1)),
                ([(KEY, b"/d/cat/a|/d/cat/b", 0, 0), (b"bad", b"/d/x/a|/d/x/b", 0, 2)], (1, 0, 1, 1)),
                ([(KEY, b"/d/cat/a|/d/cat/b|/d/dog/c", 0, 3), (KEY, None, 0, 4)], (1, 1, 1, 3))]
    heard = []
    listener = ProgressListener(heard.append)
    spark.streams.addListener(listener)
    try:
        for rows, want in arrivals:
            records(spark, rows).coalesce(1).write.mode("append").parquet(src)
            run_stages(stream_removal_progress(records_stream(spark, src), out))
            assert tuple(read_progress(spark, out).first()) == want
        deadline = time.monotonic() + 20
        while len(heard) < len(arrivals) and time.monotonic() < deadline:
            time.sleep(0.1)
    finally:
        spark.streams.removeListener(listener)
    assert [tuple(h[c] for c in COUNTS) for h in heard] == [want for _, want in arrivals]


def test_no_report_counts_as_zero(spark):
    base = tempfile.mkdtemp(prefix="progress-test-")
    assert tuple(read_progress(spark, base).first()) == (0, 0, 0, 0)


def test_two_streams_share_a_channel_folder(spark):
    base = tempfile.mkdtemp(prefix="channel-test-")
    for name in ("a", "b"):
        records(spark, [(KEY, name.encode(), 0, 0)]).write.parquet(f"{base}/{name}")
        query = start_query(records_stream(spark, f"{base}/{name}").select("record_key", "record_value"), f"{base}/checkpoint-{name}",
                            lambda batch, n: [publish(batch, f"{base}/channel", "t", n) for _ in range(2)], mode="append")
        query.awaitTermination()
    sent = read_channel(spark, f"{base}/channel").collect()
    assert sorted(bytes(r["record_value"]) for r in sent) == [b"a", b"b"]
    assert len({r["record_offset"] for r in sent}) == 2


def test_archive_takes_each_message_once(spark):
    folder = tempfile.mkdtemp(prefix="archive-test-") + "/messages"
    first = records(spark, [(KEY, b"x", 0, 5, 100), (KEY, b"x", 0, 5, 100), (None, None, 0, 9, 40), (KEY, b"y", 1, 2, 7)])
    archive_messages(first, folder)
    archive_messages(first.unionByName(records(spark, [(KEY, b"z", 0, 7, 98)])), folder)
    kept = read_channel(spark, folder)
    assert sorted((r["partition_id"], r["record_offset"]) for r in kept.collect()) == [(0, 5), (0, 7), (0, 9), (1, 2)]
    assert kept.where("record_offset = 9 and record_value is null").count() == 1


def test_late_messages_are_found_across_blocks(spark):
    times = [5, 90, 10, 91, 92, 20, 93] * 40
    rows = [(KEY, b"x", 0, i, t + i // 7 * 10) for i, t in enumerate(times)]
    latest, late = 0, []
    for *_, t in rows:
        late += [latest - t] if latest > t else []
        latest = max(latest, t)
    report = delivery_report(records(spark, rows).repartition(8)).first()
    assert (report["n_messages"], report["n_late"], report["max_late_seconds"]) == (len(rows), len(late), max(late))
    assert delivery_report(records(spark, rows).where(F.lit(False))).count() == 0
