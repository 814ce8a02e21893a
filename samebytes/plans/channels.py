"""Jobs over the channels: manifest ingest, group feed and summaries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samebytes.config import GROUPS_TOPIC, SUMMARY_TOPIC
from samebytes.functions.codecs import encode_int64_be
from samebytes.operators import feeds as FD
from samebytes.operators import manifest as M
from samebytes.operators.archive import archive_messages, delivery_report
from samebytes.operators.groups import duplicate_groups
from samebytes.operators.policy import removal_plan
from samebytes.plans.common import listed
from samebytes.plans.publishing import publish_summary, write_table
from samebytes.session import fresh_dir, materialize
from samebytes.sources.channels import KafkaTopic, batch_name, publish_to, read_from
from samebytes.sources.tables import GROUPS, MANIFEST, SUMMARIES, read_records, read_store

# Accepted manifest messages in DuckDB: one per message id, UTF-8 JSON object
# with a string fileName.
ACCEPTED_SQL = """
msgs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, partition_id, record_offset) AS rn
                 FROM manifest_records) WHERE rn = 1
),
txt AS (SELECT *, TRY(decode(record_value)) AS t FROM msgs),
acc AS (
  SELECT partition_id, record_offset, TRY(decode(record_key)) AS record_key,
         CASE WHEN json_type(t, '$.mainClass') = 'VARCHAR' THEN json_extract_string(t, '$.mainClass') END AS label,
         json_extract_string(t, '$.fileName') AS path, publish_time
  FROM txt
  WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
    AND json_type(t, '$.fileName') = 'VARCHAR'
)"""

# Accepted group records in DuckDB: 8-byte key, non-null value, members split
# on '|' with empties and repeats dropped.
GROUP_RECORDS_SQL = """
gmsgs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, partition_id, record_offset) AS rn
                 FROM group_records) WHERE rn = 1
),
grec AS (
  SELECT partition_id, record_offset, publish_time,
         CAST(('0x' || hex(record_key))::UBIGINT AS BIGINT) AS size,
         list_sort(list_distinct(list_filter(string_split(decode(record_value), '|'), lambda x: x <> ''))) AS paths
  FROM gmsgs WHERE octet_length(record_key) = 8 AND record_value IS NOT NULL
),
gmark AS (
  SELECT paths, len(list_distinct(list_transform(paths, lambda p: string_split(p, '/')[-2]))) AS n_labels
  FROM grec WHERE len(paths) > 0
),
marked AS (
  SELECT DISTINCT m AS path FROM (
    SELECT unnest(CASE WHEN n_labels = 1 THEN list_filter(paths, lambda p: p <> list_min(paths)) ELSE paths END) AS m
    FROM gmark)
),
fplan AS (
  SELECT path, string_split(path, '/')[-2] AS label,
         CASE WHEN path IN (SELECT path FROM marked) THEN 'remove' ELSE 'keep' END AS action
  FROM (SELECT DISTINCT unnest(paths) AS path FROM grec)
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip() for p in parts[:-1]) + "\n" + parts[-1]


def _manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, data_dir, MANIFEST)


def _groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.accepted_groups(read_records(spark, data_dir, GROUPS))


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted manifest messages as typed announcements."""
    return M.accepted_announcements(_manifest(spark, data_dir)).drop("topic")


READ_MANIFEST_SQL = _with(ACCEPTED_SQL, "SELECT partition_id, record_offset, record_key, label, path, publish_time FROM acc")


def manifest_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected manifest messages with the reason, written to a quarantine table."""
    out_dir = out_dir or fresh_dir(spark, "manifest_quarantine")
    return write_table(M.quarantine(_manifest(spark, data_dir)), f"{out_dir}/quarantine")


MANIFEST_QUARANTINE_SQL = """
WITH msgs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, partition_id, record_offset) AS rn
                 FROM manifest_records) WHERE rn = 1
), txt AS (SELECT *, TRY(decode(record_value)) AS t FROM msgs)
SELECT partition_id, record_offset, reason, raw_value FROM (
  SELECT partition_id, record_offset,
         CASE WHEN record_value IS NULL THEN 'null_value'
              WHEN t IS NULL OR NOT json_valid(t) OR json_type(t) <> 'OBJECT' THEN 'bad_json'
              WHEN json_type(t, '$.fileName') IS DISTINCT FROM 'VARCHAR' THEN 'no_file_name' END AS reason,
         t AS raw_value
  FROM txt) WHERE reason IS NOT NULL
"""


def attach_file_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte size and readability from the store for each announced path."""
    return M.attach_file_size(M.accepted_announcements(_manifest(spark, data_dir)),
                              read_store(spark, data_dir))


ATTACH_FILE_SIZE_SQL = _with(ACCEPTED_SQL, """
SELECT a.path, coalesce(d.length, 0) AS size, coalesce(d.content IS NOT NULL, false) AS readable
FROM (SELECT DISTINCT path FROM acc) a LEFT JOIN dataset_files d ON a.path = d.path""")


def manifest_repeat_announcements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths announced by two or more accepted messages."""
    return M.repeat_announcements(M.accepted_announcements(_manifest(spark, data_dir)))


MANIFEST_REPEAT_ANNOUNCEMENTS_SQL = _with(ACCEPTED_SQL, """
SELECT path, count(*) AS n_messages, count(DISTINCT record_key) AS n_keys,
       min(publish_time) AS first_publish_time, max(publish_time) AS last_publish_time
FROM acc GROUP BY path HAVING count(*) >= 2""")


def manifest_missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announced paths the store does not hold."""
    return M.missing_files(M.accepted_announcements(_manifest(spark, data_dir)),
                           read_store(spark, data_dir))


MANIFEST_MISSING_FILES_SQL = _with(ACCEPTED_SQL, """
SELECT path, count(*) AS n_messages FROM acc
WHERE path NOT IN (SELECT path FROM dataset_files) GROUP BY path""")


def unannounced_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed training files no accepted message names."""
    return M.unannounced_files(listed(spark, data_dir),
                               M.accepted_announcements(_manifest(spark, data_dir)))


UNANNOUNCED_FILES_SQL = _with(ACCEPTED_SQL, """
listed AS (
  SELECT path, length AS size, split_part(substr(path, 16), '/', 1) AS label FROM dataset_files
  WHERE starts_with(path, '/data/trainset/') AND regexp_full_match(substr(path, 16), '[^/]+/[^/]+')
    AND (suffix(path, 'jpg') OR suffix(path, 'png'))
)""", "SELECT label, path, size FROM listed WHERE path NOT IN (SELECT path FROM acc)")


def manifest_label_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announcements whose declared class differs from the path's folder."""
    return M.label_mismatch(M.accepted_announcements(_manifest(spark, data_dir)))


MANIFEST_LABEL_MISMATCH_SQL = _with(ACCEPTED_SQL, """
SELECT partition_id, record_offset, path, label AS main_class, folder_label FROM (
  SELECT *, CASE WHEN strpos(path, '/') > 0 THEN string_split(path, '/')[-2] END AS folder_label FROM acc)
WHERE label IS NOT NULL AND label IS DISTINCT FROM folder_label""")


def group_arrival_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each duplicate group of announced files, its announcement time span."""
    accepted = M.accepted_announcements(_manifest(spark, data_dir))
    return M.arrival_span(accepted, M.store_index(read_store(spark, data_dir))).select(
        "size", "content_hash", "n_files", "first_announced", "last_first_announced", "span_seconds")


GROUP_ARRIVAL_SPAN_SQL = _with(ACCEPTED_SQL, """
SELECT size, content_hash, n_files, first_announced, last_first_announced,
       CAST(floor(epoch_us(last_first_announced) / 1e6 - epoch_us(first_announced) / 1e6) AS BIGINT) AS span_seconds
FROM (
  SELECT d.length AS size, lower(sha256(d.content)) AS content_hash, count(*) AS n_files,
         min(f.first_t) AS first_announced, max(f.first_t) AS last_first_announced
  FROM (SELECT path, min(publish_time) AS first_t FROM acc GROUP BY path) f
  JOIN dataset_files d ON d.path = f.path
  WHERE d.content IS NOT NULL
  GROUP BY d.length, d.content HAVING count(*) > 1)""")


def _announced_groups(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(files, groups, quarantined): announced files with digests from the
    store, their duplicate groups, and the rejected messages."""
    records = _manifest(spark, data_dir)
    accepted, rejected = M.split_announcements(records)
    files = materialize(M.announced_files(accepted, M.store_index(read_store(spark, data_dir))))
    return files, duplicate_groups(files), rejected


def publish_groups(groups: DataFrame, target: str | KafkaTopic, rejects_folder: str,
                   batch_id: int | str | None = None) -> None:
    """Write groups to the group channel (folder or Kafka topic): 8-byte
    big-endian size key, sorted paths joined by '|'. Groups with a member
    containing '|' cannot be encoded on this channel; they are written to
    ``rejects_folder`` instead."""
    has_pipe = F.exists("paths", lambda p: p.contains("|"))
    clean = groups.where(~has_pipe)
    publish_to(clean.select(encode_int64_be("size").alias("record_key"),
                            F.encode(F.array_join("paths", "|"), "UTF-8").alias("record_value")),
               target, GROUPS_TOPIC, batch_id)
    batch = batch_name(groups.sparkSession, batch_id)
    groups.where(has_pipe).write.mode("overwrite").parquet(f"{rejects_folder}/batch={batch}")


def detect_duplicates_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Groups of byte-identical announced files, published to the group channel."""
    out_dir = out_dir or fresh_dir(spark, "detect_duplicates_batch")
    _, groups, rejected = _announced_groups(spark, data_dir)
    groups = write_table(groups, f"{out_dir}/groups")
    write_table(rejected, f"{out_dir}/quarantine")
    publish_groups(groups, f"{out_dir}/group_channel", f"{out_dir}/unpublishable_groups")
    return groups.select("size", "content_hash", "paths", "n_files")


DETECT_DUPLICATES_BATCH_SQL = _with(ACCEPTED_SQL, """
SELECT d.length AS size, lower(sha256(d.content)) AS content_hash,
       list_sort(list(d.path)) AS paths, count(*) AS n_files
FROM (SELECT DISTINCT path FROM acc) a JOIN dataset_files d ON a.path = d.path
WHERE d.content IS NOT NULL
GROUP BY d.length, d.content HAVING count(*) > 1""")


def dedup_from_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Removal plan for announced files; bad messages quarantined, total published."""
    from samebytes.operators.policy import observe_progress
    out_dir = out_dir or fresh_dir(spark, "dedup_from_manifest")
    files, _, rejected = _announced_groups(spark, data_dir)
    write_table(rejected, f"{out_dir}/quarantine")
    plan, obs = observe_progress(removal_plan(files).drop("content_hash"))
    written = write_table(plan, f"{out_dir}/plan")
    publish_summary(spark, obs.get["n_remove"], f"{out_dir}/summary", SUMMARY_TOPIC)
    return written


DEDUP_FROM_MANIFEST_SQL = _with(ACCEPTED_SQL, """
files AS (
  SELECT d.path, d.length AS size, d.content,
         CASE WHEN strpos(d.path, '/') > 0 THEN string_split(d.path, '/')[-2] END AS label
  FROM (SELECT DISTINCT path FROM acc) a JOIN dataset_files d ON a.path = d.path
  WHERE d.content IS NOT NULL
),
grp AS (
  SELECT size, content, count(*) AS n_files, count(DISTINCT coalesce(label, chr(0))) AS n_labels,
         min(path) AS keeper
  FROM files GROUP BY size, content HAVING count(*) > 1
)""", """
SELECT f.size, f.path, f.label,
       CASE WHEN g.n_labels = 1 THEN 'same_class' ELSE 'cross_class' END AS verdict,
       CASE WHEN g.n_labels = 1 AND f.path = g.keeper THEN 'keep' ELSE 'remove' END AS action
FROM files f JOIN grp g ON f.size = g.size AND f.content = g.content""")


def read_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted group records with distinct, sorted members."""
    return _groups(spark, data_dir).select("partition_id", "record_offset", "size", "paths",
                                           "n_files", "publish_time")


READ_DUPLICATE_GROUPS_SQL = _with(GROUP_RECORDS_SQL, """
SELECT partition_id, record_offset, size, paths, len(paths) AS n_files, publish_time FROM grec""")


def group_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group-channel messages counted by defect kind."""
    return FD.feed_quality(read_records(spark, data_dir, GROUPS))


GROUP_FEED_QUALITY_SQL = """
WITH per_message AS (
  SELECT topic, partition_id, record_offset, count(*) AS copies,
         any_value(record_key) AS k, any_value(record_value) AS v
  FROM group_records GROUP BY topic, partition_id, record_offset
),
parts AS (
  SELECT copies, k, v, string_split(TRY(decode(v)), '|') AS p FROM per_message
),
members AS (
  SELECT copies, k, v, p, list_filter(p, lambda x: x <> '') AS m FROM parts
),
kinds AS (
  SELECT CASE WHEN k IS NULL OR octet_length(k) <> 8 THEN 'bad_key'
              WHEN v IS NULL THEN 'null_value'
              WHEN len(m) = 0 THEN 'no_members'
              WHEN len(list_distinct(m)) = 1 THEN 'single_member'
              WHEN len(m) > len(list_distinct(m)) THEN 'repeated_member'
              WHEN list_contains(p, '') THEN 'empty_member'
              ELSE 'ok' END AS kind
  FROM members
),
counts AS (
  SELECT 'redelivered' AS kind, CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS n FROM per_message
  UNION ALL SELECT kind, count(*) FROM kinds GROUP BY kind
)
SELECT k.kind, coalesce(c.n, 0) AS n_records
FROM (VALUES ('redelivered'), ('bad_key'), ('null_value'), ('no_members'), ('single_member'),
             ('repeated_member'), ('empty_member'), ('ok')) AS k(kind)
LEFT JOIN counts c ON c.kind = k.kind
"""


def feed_final_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final groups of the channel: member sets no larger record of the size contains."""
    return FD.final_groups(_groups(spark, data_dir))


FEED_FINAL_GROUPS_SQL = _with(GROUP_RECORDS_SQL, """
sets AS (
  SELECT size, paths, count(*) AS n_records, max(publish_time) AS last_publish_time
  FROM grec WHERE len(paths) > 0 GROUP BY size, paths
)""", """
SELECT s.size, s.paths, len(s.paths) AS n_files, s.n_records, s.last_publish_time FROM sets s
WHERE NOT EXISTS (SELECT 1 FROM sets t WHERE t.size = s.size AND len(t.paths) > len(s.paths)
                  AND list_has_all(t.paths, s.paths))""")


def feed_connected_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of paths linked through shared group records."""
    return FD.connected_groups(_groups(spark, data_dir))


# Clusters in DuckDB: every path reachable from a path over the star links
# of the records; the cluster id is the smallest reachable path.
FEED_CONNECTED_GROUPS_SQL = "WITH RECURSIVE " + GROUP_RECORDS_SQL.strip() + """,
linked AS (SELECT size, paths FROM grec WHERE len(paths) >= 2),
edges AS (
  SELECT DISTINCT a, b FROM (
    SELECT list_min(paths) AS a, unnest(paths) AS b FROM linked
    UNION ALL
    SELECT unnest(paths) AS a, list_min(paths) AS b FROM linked) WHERE a <> b
),
reach(node, src) AS (
  SELECT DISTINCT a, a FROM edges
  UNION
  SELECT e.b, r.src FROM reach r JOIN edges e ON r.node = e.a
),
labels AS (SELECT node, min(src) AS label FROM reach GROUP BY node),
clusters AS (SELECT label, count(*) AS n_files, list_sort(list(node)) AS paths FROM labels GROUP BY label),
sizes AS (
  SELECT l.label, count(DISTINCT g.size) AS n_sizes
  FROM grec g JOIN labels l ON list_min(g.paths) = l.node WHERE len(g.paths) >= 1 GROUP BY l.label
)
SELECT c.label AS cluster_id, c.n_files, s.n_sizes, c.paths FROM clusters c JOIN sizes s ON c.label = s.label
"""


def feed_removal_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per path named on the group channel, whether the policy marks it."""
    return FD.feed_removal_plan(_groups(spark, data_dir))


FEED_REMOVAL_PLAN_SQL = _with(GROUP_RECORDS_SQL, "SELECT path, label, action FROM fplan")


def feed_removal_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class, channel-named files kept and removed."""
    return FD.feed_removal_by_class(FD.feed_removal_plan(_groups(spark, data_dir)))


FEED_REMOVAL_BY_CLASS_SQL = _with(GROUP_RECORDS_SQL, """
SELECT label, count(*) AS n_files, count(*) FILTER (WHERE action = 'remove') AS n_remove,
       count(*) FILTER (WHERE action = 'keep') AS n_keep FROM fplan GROUP BY label""")


def remove_duplicates_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct paths the channel's records mark, published as one summary."""
    out_dir = out_dir or fresh_dir(spark, "remove_duplicates_batch")
    total = FD.marked_paths(_groups(spark, data_dir)).agg(F.count(F.lit(1)).alias("n_remove"))
    n = total.first()["n_remove"]
    publish_summary(spark, n, f"{out_dir}/summary", SUMMARY_TOPIC)
    return spark.read.parquet(f"{out_dir}/summary").select(
        F.conv(F.hex("record_value"), 16, 10).cast("bigint").alias("n_remove"))


REMOVE_DUPLICATES_BATCH_SQL = _with(GROUP_RECORDS_SQL, "SELECT count(*) AS n_remove FROM marked")


def read_removal_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary messages decoded into integers."""
    return FD.removal_summaries(read_records(spark, data_dir, SUMMARIES))


READ_REMOVAL_SUMMARIES_SQL = """
SELECT partition_id, record_offset,
       CAST(('0x' || hex(record_key))::UINTEGER::BIGINT - CASE WHEN ('0x' || hex(record_key))::UINTEGER >= 2147483648 THEN 4294967296 ELSE 0 END AS INTEGER) AS summary_key,
       ('0x' || hex(record_value))::UINTEGER::BIGINT - CASE WHEN ('0x' || hex(record_value))::UINTEGER >= 2147483648 THEN 4294967296 ELSE 0 END AS n_remove,
       publish_time
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, partition_id, record_offset) AS rn
                     FROM summary_records) WHERE rn = 1)
WHERE octet_length(record_key) = 4 AND octet_length(record_value) = 4
"""


def latest_removal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The removal total of the most recent run on the summary channel."""
    return FD.latest_summary(FD.removal_summaries(read_records(spark, data_dir, SUMMARIES)))


def manifest_latest_announcements(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  cutoff: str = "2026-07-21T00:00:00Z") -> DataFrame:
    """An announcements table keyed by path, built from the older messages and
    then upserted with the rest; each path keeps its latest announcement."""
    from samebytes.operators.tables import KeyedTable
    out_dir = out_dir or fresh_dir(spark, "manifest_latest_announcements")
    accepted = M.accepted_announcements(_manifest(spark, data_dir)).drop("topic")
    instant = F.lit(cutoff).cast("timestamp")
    older = accepted.where(F.col("publish_time") < instant)
    newer = accepted.where(~(F.col("publish_time") < instant))
    table = KeyedTable(f"{out_dir}/announcements", ["path"])
    table.create(M.latest_by_path(older))
    table.merge(M.latest_by_path(newer), _newer_announcement)
    return table.read().select("path", "label", "record_key", "publish_time", "partition_id",
                               "record_offset")


def _newer_announcement(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Of two rows for a path, the one with the later (time, partition, offset)."""
    return M.latest_by_path(current.unionByName(incoming))


MANIFEST_LATEST_ANNOUNCEMENTS_SQL = _with(ACCEPTED_SQL, """
SELECT path, label, record_key, publish_time, partition_id, record_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY publish_time DESC, partition_id DESC,
                                                          record_offset DESC) AS r FROM acc)
WHERE r = 1""")


def archive_channels(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     sources: Sequence[str | KafkaTopic] = ()) -> DataFrame:
    """Archive all messages of the channels, and report what was saved, redelivered and late.

    ``sources`` are channel folders or Kafka topics, by default the three channel dumps.
    Messages already in the archive ``<out_dir>/messages`` are not added again."""
    out_dir = out_dir or fresh_dir(spark, "archive_channels")
    channels = [read_from(spark, s) for s in sources] or [read_records(spark, data_dir, t) for t in (MANIFEST, GROUPS, SUMMARIES)]
    records = reduce(DataFrame.unionByName, channels)
    archive_messages(records, f"{out_dir}/messages")
    return delivery_report(records)


ARCHIVE_CHANNELS_SQL = """
WITH delivered AS (
  SELECT topic, partition_id, record_offset, publish_time FROM manifest_records
  UNION ALL SELECT topic, partition_id, record_offset, publish_time FROM group_records
  UNION ALL SELECT topic, partition_id, record_offset, publish_time FROM summary_records
),
messages AS (
  SELECT topic, partition_id, record_offset, min(publish_time) AS publish_time, count(*) AS copies
  FROM delivered GROUP BY ALL
),
timed AS (
  SELECT *, max(publish_time) OVER (PARTITION BY topic, partition_id ORDER BY record_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM messages
)
SELECT topic, partition_id, count(*) AS n_messages, CAST(sum(copies - 1) AS BIGINT) AS n_redelivered,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       count(*) FILTER (latest > publish_time) AS n_late,
       coalesce(max((epoch_us(latest) - epoch_us(publish_time)) // 1000000) FILTER (latest > publish_time), 0) AS max_late_seconds
FROM timed GROUP BY topic, partition_id
"""
