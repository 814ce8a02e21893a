"""Jobs over the file store: listing, size buckets, groups and the plan.

Each job has the signature ``(spark, data_dir)``. Where the answer can be
stated in SQL, a DuckDB query over the same tables sits beside the job as a
constant ending in ``_SQL``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samebytes.config import DEFAULT_ROOT, DEFAULT_SUFFIXES, SUMMARY_TOPIC
from samebytes.operators import groups as G
from samebytes.operators import listing as L
from samebytes.operators import policy as P
from samebytes.plans.common import hashed, listed
from samebytes.plans.publishing import publish_summary, write_table
from samebytes.session import fresh_dir
from samebytes.sources.tables import read_store

# Listed training files in DuckDB: below /data/trainset, exactly one folder
# level, path ending in jpg or png (case-sensitive).
LISTED_FILES_SQL = """
listed AS (
  SELECT path, length AS size, content, modification_time,
         split_part(substr(path, 16), '/', 1) AS label
  FROM dataset_files
  WHERE starts_with(path, '/data/trainset/')
    AND regexp_full_match(substr(path, 16), '[^/]+/[^/]+')
    AND (suffix(path, 'jpg') OR suffix(path, 'png'))
)"""

# Groups of byte-identical readable listed files with their label counts,
# and the removal plan over their members.
GROUPS_SQL = LISTED_FILES_SQL + """,
grp AS (
  SELECT size, content, lower(sha256(content)) AS content_hash,
         list_sort(list(path)) AS paths, count(*) AS n_files,
         count(DISTINCT label) AS n_labels, min(path) AS keeper
  FROM listed WHERE content IS NOT NULL
  GROUP BY size, content HAVING count(*) > 1
),
plan AS (
  SELECT l.size, l.path, l.label,
         CASE WHEN g.n_labels = 1 THEN 'same_class' ELSE 'cross_class' END AS verdict,
         CASE WHEN g.n_labels = 1 AND l.path = g.keeper THEN 'keep' ELSE 'remove' END AS action
  FROM listed l JOIN grp g ON l.content = g.content AND l.size = g.size
)"""


def _with(sql: str, body: str) -> str:
    return "WITH " + sql.strip() + "\n" + body


def scan_labeled_files(spark: SparkSession, data_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """label, path, size of every store file two levels below the root, any suffix."""
    return L.scan_labeled_files(read_store(spark, data_dir), root)


SCAN_LABELED_FILES_SQL = """
SELECT split_part(substr(path, 16), '/', 1) AS label, path, length AS size
FROM dataset_files
WHERE starts_with(path, '/data/trainset/') AND regexp_full_match(substr(path, 16), '[^/]+/[^/]+')
"""


def filter_by_extension(spark: SparkSession, data_dir: str, root: str = DEFAULT_ROOT,
                        suffixes=DEFAULT_SUFFIXES) -> DataFrame:
    """label, path of two-level files whose path ends with a configured suffix."""
    files = L.training_files(read_store(spark, data_dir), root)
    return L.filter_by_extension(files, suffixes).select("label", "path")


FILTER_BY_EXTENSION_SQL = _with(LISTED_FILES_SQL, "SELECT label, path FROM listed")


def label_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """path and its parent folder name for every stored file."""
    return L.label_from_path(read_store(spark, data_dir))


LABEL_FROM_PATH_SQL = """
SELECT path, CASE WHEN strpos(path, '/') > 0
                  THEN string_split(path, '/')[-2] END AS label
FROM dataset_files
"""


def size_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per byte size among listed files, with the sorted paths."""
    return G.size_buckets(listed(spark, data_dir).select("path", "size"))


SIZE_BUCKETS_SQL = _with(LISTED_FILES_SQL, """
SELECT size, list_sort(list(path)) AS paths, count(*) AS n_files FROM listed GROUP BY size""")


def shared_size_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size buckets holding two or more listed files."""
    return G.keep_multi_member(size_buckets(spark, data_dir))


SHARED_SIZE_BUCKETS_SQL = SIZE_BUCKETS_SQL + " HAVING count(*) > 1"


def candidate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """size, path of listed files whose size another listed file shares."""
    return G.candidate_files(listed(spark, data_dir).select("path", "size"))


CANDIDATE_FILES_SQL = _with(LISTED_FILES_SQL, """
SELECT size, path FROM listed
WHERE size IN (SELECT size FROM listed GROUP BY size HAVING count(*) > 1)""")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of two or more byte-identical readable listed files."""
    return G.duplicate_groups(hashed(spark, data_dir, keep=False))


DUPLICATE_GROUPS_SQL = _with(GROUPS_SQL, "SELECT size, content_hash, paths, n_files FROM grp")


def verified_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate groups whose members are confirmed equal byte for byte."""
    return G.verified_duplicate_groups(listed(spark, data_dir))


VERIFIED_DUPLICATE_GROUPS_SQL = DUPLICATE_GROUPS_SQL


def verified_removal_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The removal plan with every group confirmed on the full bytes."""
    return P.verified_removal_plan(listed(spark, data_dir)).drop("content_hash")


def classify_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each duplicate group with its distinct-label count and verdict."""
    groups = G.duplicate_groups(hashed(spark, data_dir, keep=False))
    return P.classify_groups(groups).select("size", "content_hash", "paths", "n_labels", "verdict")


CLASSIFY_GROUPS_SQL = _with(GROUPS_SQL, """
SELECT size, content_hash, paths, n_labels,
       CASE WHEN n_labels = 1 THEN 'same_class' ELSE 'cross_class' END AS verdict FROM grp""")


def removal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per duplicate group, the number of files the policy marks."""
    groups = G.duplicate_groups(hashed(spark, data_dir, keep=False))
    return P.removal_counts(groups).select("size", "content_hash", "paths", "n_remove")


REMOVAL_COUNTS_SQL = _with(GROUPS_SQL, """
SELECT size, content_hash, paths,
       CASE WHEN n_labels = 1 THEN n_files - 1 ELSE n_files END AS n_remove FROM grp""")


def removal_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the number of listed files the policy marks."""
    return P.removal_total_from_stats(G.group_stats(hashed(spark, data_dir, keep=False)))


REMOVAL_TOTAL_SQL = _with(GROUPS_SQL, """
SELECT CAST(coalesce(sum(CASE WHEN n_labels = 1 THEN n_files - 1 ELSE n_files END), 0) AS BIGINT)
       AS n_remove FROM grp""")


def removal_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plan: one row per group member with its verdict and action."""
    return P.removal_plan(hashed(spark, data_dir)).drop("content_hash")


REMOVAL_PLAN_SQL = _with(GROUPS_SQL, "SELECT size, path, label, verdict, action FROM plan")
VERIFIED_REMOVAL_PLAN_SQL = REMOVAL_PLAN_SQL


def dedup_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """List, group, write the removal plan table and publish its total.

    The plan is written once; the number of ``remove`` rows is observed
    during that write, then published as one summary message (key 0, value
    n_remove, 4-byte big-endian). Stored files are never touched.
    """
    out_dir = out_dir or fresh_dir(spark, "dedup_dataset")
    plan = P.removal_plan(hashed(spark, data_dir)).drop("content_hash")
    observed, obs = P.observe_progress(plan)
    written = write_table(observed, f"{out_dir}/plan")
    publish_summary(spark, obs.get["n_remove"], f"{out_dir}/summary", SUMMARY_TOPIC)
    return written


DEDUP_DATASET_SQL = REMOVAL_PLAN_SQL


def observe_progress(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Removal metrics gathered while the plan is written, as one row."""
    out_dir = out_dir or fresh_dir(spark, "observe_progress")
    plan = P.removal_plan(hashed(spark, data_dir)).drop("content_hash")
    observed, obs = P.observe_progress(plan)
    write_table(observed, f"{out_dir}/plan")
    metrics = obs.get
    return spark.createDataFrame(
        [(int(metrics["n_remove"]), int(metrics["n_same_class"]), int(metrics["n_cross_class"]))],
        "n_remove bigint, n_same_class bigint, n_cross_class bigint")


OBSERVE_PROGRESS_SQL = _with(GROUPS_SQL, """
SELECT count(*) FILTER (WHERE action = 'remove') AS n_remove,
       count(*) FILTER (WHERE action = 'remove' AND verdict = 'same_class') AS n_same_class,
       count(*) FILTER (WHERE action = 'remove' AND verdict = 'cross_class') AS n_cross_class
FROM plan""")


def empty_and_unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed files that are empty or unreadable."""
    return L.empty_and_unreadable(listed(spark, data_dir))


EMPTY_AND_UNREADABLE_FILES_SQL = _with(LISTED_FILES_SQL, """
SELECT label, path, size, content IS NOT NULL AS readable FROM listed
WHERE size = 0 OR content IS NULL""")


def skipped_entries_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored files the scan leaves out, with the reason."""
    return L.skipped_entries(read_store(spark, data_dir))


SKIPPED_ENTRIES_REPORT_SQL = """
SELECT path, reason, length AS size FROM (
  SELECT path, length,
    CASE WHEN NOT starts_with(path, '/data/trainset/') THEN 'other_root'
         WHEN strpos(substr(path, 16), '/') = 0 THEN 'root_file'
         WHEN length(substr(path, 16)) - length(replace(substr(path, 16), '/', '')) > 1 THEN 'too_deep'
         WHEN NOT regexp_full_match(substr(path, 16), '[^/]+/[^/]+') THEN 'layout'
         WHEN NOT (suffix(path, 'jpg') OR suffix(path, 'png')) THEN 'suffix'
    END AS reason
  FROM dataset_files) WHERE reason IS NOT NULL
"""


def extension_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and bytes per class and file suffix, any suffix."""
    return L.extension_profile(read_store(spark, data_dir).select("path", "length"))


EXTENSION_PROFILE_SQL = """
SELECT label, extension, count(*) AS n_files, CAST(sum(length) AS BIGINT) AS n_bytes FROM (
  SELECT split_part(substr(path, 16), '/', 1) AS label, length,
         CASE WHEN strpos(split_part(substr(path, 16), '/', 2), '.') > 0
              THEN string_split(split_part(substr(path, 16), '/', 2), '.')[-1] ELSE '' END AS extension
  FROM dataset_files
  WHERE starts_with(path, '/data/trainset/') AND regexp_full_match(substr(path, 16), '[^/]+/[^/]+'))
GROUP BY label, extension
"""


def survivor_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Listed files the plan does not mark, also published as manifest messages."""
    from samebytes.plans.publishing import publish_manifest
    out_dir = out_dir or fresh_dir(spark, "survivor_manifest")
    h = hashed(spark, data_dir)
    removed = P.removal_plan(h).where(F.col("action") == P.REMOVE).select("path")
    survivors = h.join(removed, "path", "left_anti").select("label", "path", "size")
    written = write_table(survivors, f"{out_dir}/survivors")
    publish_manifest(written, f"{out_dir}/manifest")
    return written


SURVIVOR_MANIFEST_SQL = _with(GROUPS_SQL, """
SELECT label, path, size FROM listed
WHERE path NOT IN (SELECT path FROM plan WHERE action = 'remove')""")


def scan_and_announce_files(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            root: str = DEFAULT_ROOT, suffixes=DEFAULT_SUFFIXES) -> DataFrame:
    """Scan the root, keep the suffixes and announce each file on the manifest
    channel under a fresh random UUID key; returns the messages as read back.

    The root check runs before anything is written, so a missing root
    announces nothing.
    """
    from samebytes.functions.announcements import parse_announcements
    from samebytes.plans.publishing import publish_manifest
    from samebytes.sources.channels import read_channel
    out_dir = out_dir or fresh_dir(spark, "scan_and_announce_files")
    store = read_store(spark, data_dir)
    L.require_root(store, root)
    files = L.listed_files(store, root, suffixes).select("label", "path")
    publish_manifest(files, f"{out_dir}/manifest")
    sent = parse_announcements(read_channel(spark, f"{out_dir}/manifest"))
    return sent.select(F.col("record_key").cast("string").alias("record_key"),
                       F.col("label").alias("main_class"), F.col("path").alias("file_name"))


ANNOUNCED_FILES_SQL = _with(LISTED_FILES_SQL, """
SELECT label AS main_class, path AS file_name FROM listed""")


def publish_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Manifest messages of the listed files, read back as JSON text values."""
    from samebytes.plans.publishing import publish_manifest as publish
    from samebytes.sources.channels import read_channel
    out_dir = out_dir or fresh_dir(spark, "publish_manifest")
    publish(listed(spark, data_dir).select("label", "path"), f"{out_dir}/manifest")
    return read_channel(spark, f"{out_dir}/manifest").select(
        F.col("record_value").cast("string").alias("value"))


PUBLISH_MANIFEST_SQL = _with(LISTED_FILES_SQL, """
SELECT CAST(json_object('mainClass', label, 'fileName', path) AS VARCHAR) AS value FROM listed""")


def keep_multi_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size buckets of two or more listed files (the size test)."""
    return shared_size_buckets(spark, data_dir)


KEEP_MULTI_MEMBER_SQL = SHARED_SIZE_BUCKETS_SQL


def publish_duplicate_groups(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Duplicate groups written to the group channel, read back as hex key and value."""
    from samebytes.plans.channels import publish_groups
    from samebytes.sources.channels import read_channel
    out_dir = out_dir or fresh_dir(spark, "publish_duplicate_groups")
    groups = G.duplicate_groups(hashed(spark, data_dir, keep=False))
    publish_groups(groups, f"{out_dir}/group_channel", f"{out_dir}/unpublishable")
    return read_channel(spark, f"{out_dir}/group_channel").select(
        F.lower(F.hex("record_key")).alias("key_hex"), F.col("record_value").cast("string").alias("value"))


PUBLISH_DUPLICATE_GROUPS_SQL = _with(GROUPS_SQL, """
SELECT lower(lpad(hex(size), 16, '0')) AS key_hex, array_to_string(paths, '|') AS value FROM grp
WHERE NOT list_bool_or(list_transform(paths, lambda p: strpos(p, '|') > 0))""")


def publish_removal_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The removal total published as one summary message, read back decoded."""
    from samebytes.functions.codecs import decode_int32_be
    from samebytes.sources.channels import read_channel
    out_dir = out_dir or fresh_dir(spark, "publish_removal_summary")
    n = removal_total(spark, data_dir).first()["n_remove"]
    publish_summary(spark, n, f"{out_dir}/summary", SUMMARY_TOPIC)
    return read_channel(spark, f"{out_dir}/summary").select(
        decode_int32_be("record_key").cast("int").alias("key"), decode_int32_be("record_value").alias("n_remove"))


PUBLISH_REMOVAL_SUMMARY_SQL = _with(GROUPS_SQL, """
SELECT 0 AS key, CAST(coalesce(sum(CASE WHEN n_labels = 1 THEN n_files - 1 ELSE n_files END), 0) AS BIGINT)
       AS n_remove FROM grp""")
