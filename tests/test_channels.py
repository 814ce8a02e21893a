"""Channel codecs, manifest parsing, group feeds and summaries."""

from __future__ import annotations

import struct


from samebytes.functions.codecs import decode_int32_be, decode_int64_be, encode_int32_be, encode_int64_be
from samebytes.operators import feeds as FD
from samebytes.operators import manifest as M
from tests.helpers import records


def test_big_endian_round_trip(spark):
    values = [0, 1, 258, 4096, 2 ** 40, -5]
    df = spark.createDataFrame([(v,) for v in values], "n bigint")
    rows = df.select(encode_int64_be("n").alias("b")).select(decode_int64_be("b").alias("n"), "b").collect()
    assert [r["n"] for r in rows] == values
    assert [bytes(r["b"]) for r in rows] == [struct.pack(">q", v) for v in values]
    small = spark.createDataFrame([(5,)], "n bigint").select(encode_int32_be("n").alias("b"))
    assert bytes(small.first()["b"]) == b"\x00\x00\x00\x05"
    neg = spark.createDataFrame([(struct.pack(">i", -2),)], "b binary").select(decode_int32_be("b"))
    assert neg.first()[0] == -2


def test_manifest_acceptance_and_reasons(spark):
    # Made-up messages for the test, several deliberately malformed.
    values = [
        b'{"mainClass": "cat", "fileName": "/d/cat/a.jpg", "extra": 1}',
        b'{\n "fileName": "/d/caf\\u00e9/b.jpg"\n}',
        b"{bad",
        None,
        b'{"mainClass": "cat"}',
        b'{"fileName": null}',
        b'{"fileName": 12}',
        b'[1, 2]',
        b'\xff\xfe',
        b'{"mainClass": "cat", "fileName": "/d/cat/a.jp',
    ]
    df = records(spark, [(b"k", v, 0, i) for i, v in enumerate(values)])
    acc = {r["record_offset"]: (r["label"], r["path"]) for r in M.accepted_announcements(df).collect()}
    assert acc == {0: ("cat", "/d/cat/a.jpg"), 1: (None, "/d/café/b.jpg")}
    reasons = {r["record_offset"]: r["reason"] for r in M.quarantine(df).collect()}
    assert reasons == {2: "bad_json", 3: "null_value", 4: "no_file_name", 5: "no_file_name",
                       6: "no_file_name", 7: "bad_json", 8: "bad_json", 9: "bad_json"}


def test_redelivery_counts_once(spark):
    v = b'{"mainClass": "cat", "fileName": "/d/cat/a.jpg"}'
    df = records(spark, [(b"k", v, 0, 1), (b"k", v, 0, 1), (b"k", v, 0, 2)])
    rep = M.repeat_announcements(M.accepted_announcements(df)).collect()
    assert [(r["n_messages"], r["n_keys"]) for r in rep] == [(2, 1)]


def _group_records(spark, values):
    return records(spark, [(struct.pack(">q", s), v, 0, i) for i, (s, v) in enumerate(values)])


def test_group_members_are_distinct_and_sorted(spark):
    df = _group_records(spark, [(4, b"/d/cat/b|/d/cat/a|/d/cat/b|"), (4, b"|")])
    rows = FD.accepted_groups(df).orderBy("record_offset").collect()
    assert rows[0]["paths"] == ["/d/cat/a", "/d/cat/b"] and rows[1]["paths"] == []
    assert FD.marked_paths(FD.accepted_groups(df)).count() == 1


def test_final_groups_replace_revisions(spark):
    vals = [(4, b"a|b"), (4, b"a|b|c"), (4, b"c|b|a"), (4, b"x|y"), (8, b"a|b"), (4, b"b|c|d")]
    rows = FD.final_groups(FD.accepted_groups(_group_records(spark, vals))).collect()
    got = sorted((r["size"], tuple(r["paths"]), r["n_records"]) for r in rows)
    assert got == [(4, ("a", "b", "c"), 2), (4, ("b", "c", "d"), 1), (4, ("x", "y"), 1), (8, ("a", "b"), 1)]


def test_final_groups_overlapping_case(spark):
    # {a,b} lies inside {a,b,c}, while a and b each also sit in a larger other set.
    vals = [(4, b"a|b"), (4, b"a|b|c"), (4, b"a|w|x|y"), (4, b"b|u|v|z")]
    rows = FD.final_groups(FD.accepted_groups(_group_records(spark, vals))).collect()
    got = sorted(tuple(r["paths"]) for r in rows)
    assert got == [("a", "b", "c"), ("a", "w", "x", "y"), ("b", "u", "v", "z")]


def _components(sets):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for s in sets:
        for p in s[1:]:
            parent[find(p)] = find(s[0])
    clusters = {}
    for s in sets:
        for p in s:
            clusters.setdefault(find(p), set()).add(p)
    return sorted(tuple(sorted(c)) for c in clusters.values() if len(c) > 1)


def test_connected_groups_match_union_find(spark):
    vals = [(4, b"a|b"), (4, b"b|c"), (8, b"c|d"), (4, b"x|y"), (4, b"q"), (16, b"e|f|g"), (16, b"g|h")]
    rows = FD.connected_groups(FD.accepted_groups(_group_records(spark, vals))).collect()
    got = sorted(tuple(r["paths"]) for r in rows)
    want = _components([v.decode().split("|") for _, v in vals if b"|" in v])
    assert got == want
    by_id = {r["cluster_id"]: (r["n_files"], r["n_sizes"]) for r in rows}
    assert by_id == {"a": (4, 2), "x": (2, 1), "e": (4, 1)}


def test_feed_quality_kinds(spark):
    # Made-up channel messages for the test, with deliberately broken keys and values.
    k = struct.pack(">q", 4)
    rows = [(k, b"a|b", 0, 0), (k, b"a|b", 0, 0), (b"short", b"a|b", 0, 1), (None, b"a|b", 0, 2),
            (k, None, 0, 3), (k, b"|", 0, 4), (k, b"a", 0, 5), (k, b"a|b|a", 0, 6), (k, b"a|b|", 0, 7),
            (k, b"a|c", 0, 8)]
    got = {r["kind"]: r["n_records"] for r in FD.feed_quality(records(spark, rows)).collect()}
    assert got == {"redelivered": 1, "bad_key": 2, "null_value": 1, "no_members": 1, "single_member": 1,
                   "repeated_member": 1, "empty_member": 1, "ok": 2}


def test_summaries_and_latest_run(spark):
    z = struct.pack(">i", 0)
    rows = [(z, struct.pack(">i", 0), 0, 0, 0), (z, struct.pack(">i", 7), 1, 0, 1),
            (z, struct.pack(">i", 0), 0, 1, 3600), (z, struct.pack(">i", 9), 2, 0, 3601),
            (z, b"\x00", 0, 2, 3602)]
    s = FD.removal_summaries(records(spark, rows))
    assert s.count() == 4
    latest = FD.latest_summary(s).first()
    assert (latest["n_remove"], latest["n_messages"]) == (9, 2)


def test_connected_groups_with_hot_hubs(spark):
    # A large record makes its smallest member a hub; a tiny hot threshold
    # sends both joins through the broadcast path.
    big = b"|".join(f"p{i:03d}".encode() for i in range(60))
    vals = [(4, big), (4, b"p059|q1"), (8, b"r|s")]
    df = FD.accepted_groups(_group_records(spark, vals))
    plain = sorted(tuple(r["paths"]) for r in FD.connected_groups(df).collect())
    split = sorted(tuple(r["paths"]) for r in FD.connected_groups(df, hot_rows=5).collect())
    assert plain == split == _components([v.decode().split("|") for _, v in vals])


def test_quick_publishes_get_distinct_message_ids(spark):
    import tempfile

    from samebytes.plans.publishing import publish_summary
    from samebytes.sources.channels import read_channel
    folder = tempfile.mkdtemp(prefix="channel-") + "/summary"
    for run in ("run-a", "run-b", "run-c"):
        publish_summary(spark, 7, folder, "t", batch_id=run)
    rows = read_channel(spark, folder).collect()
    assert len(rows) == 3
    assert len({(r["partition_id"], r["record_offset"]) for r in rows}) == 3
