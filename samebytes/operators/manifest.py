"""Manifest messages: acceptance, quarantine and announcement reports.

Every report starts from *accepted announcements*: one row per distinct
message (topic, partition, offset) whose value is a JSON object with a
string ``fileName``. Rejected messages go to a quarantine frame with the
reason instead of failing the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samebytes.functions.announcements import parse_announcements
from samebytes.functions.codecs import content_digest, utf8_text
from samebytes.functions.paths import folder_label
from samebytes.sources.tables import distinct_messages


def _parsed(records: DataFrame) -> DataFrame:
    """Messages parsed before the shuffle that removes redeliveries, so only
    the parsed fields -- and the raw text of rejected messages alone -- cross
    it. Redeliveries are verbatim copies, so parsing each copy is safe."""
    parsed = parse_announcements(records).select(
        "topic", "partition_id", "record_offset", "publish_time", "reason", "label", "path",
        F.col("record_key").cast("string").alias("record_key"),
        F.when(F.col("reason").isNotNull(), utf8_text("record_value")).alias("raw_value"))
    return distinct_messages(parsed)


def accepted_announcements(records: DataFrame) -> DataFrame:
    """partition_id, record_offset, record_key, label, path, publish_time, topic."""
    return (_parsed(records).where(F.col("reason").isNull())
            .select("partition_id", "record_offset", "record_key",
                    "label", "path", "publish_time", "topic"))


def quarantine(records: DataFrame) -> DataFrame:
    """partition_id, record_offset, reason, raw_value of each rejected message."""
    return (_parsed(records).where(F.col("reason").isNotNull())
            .select("partition_id", "record_offset", "reason", "raw_value"))


def split_announcements(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined) from one parse of the distinct messages."""
    return accepted_announcements(records), quarantine(records)


def store_index(store: DataFrame) -> DataFrame:
    """path, size, readable, content_hash of every stored file.

    The digest is computed in the scan stage, so joins on ``path`` shuffle
    only these small columns, never the bytes.
    """
    return store.select("path", F.col("length").alias("size"),
                        F.col("content").isNotNull().alias("readable"),
                        content_digest("content").alias("content_hash"))


def announced_files(accepted: DataFrame, index: DataFrame) -> DataFrame:
    """Distinct announced paths joined to the store: path, label (folder), size,
    readable, content_hash; missing files get size 0 and readable false."""
    paths = accepted.select("path").distinct()
    return (paths.join(index, "path", "left")
            .select("path", folder_label("path").alias("label"),
                    F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
                    F.coalesce("readable", F.lit(False)).alias("readable"),
                    "content_hash"))


def attach_file_size(accepted: DataFrame, store: DataFrame) -> DataFrame:
    """path, size, readable per distinct announced path (no content is hashed).

    Sizes come from a scan without the content. Unreadable files are found apart, by a
    filter for null contents that skips the row groups without any.
    """
    sizes = store.select("path", F.col("length").alias("size"))
    unreadable = store.where(F.col("content").isNull()).select("path", F.lit(True).alias("unreadable"))
    paths = accepted.select("path").distinct()
    return (paths.join(sizes, "path", "left").join(unreadable, "path", "left")
            .select("path", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
                    (F.col("size").isNotNull() & F.col("unreadable").isNull()).alias("readable")))


def repeat_announcements(accepted: DataFrame) -> DataFrame:
    """Paths with two or more accepted messages, their keys and time range."""
    return (accepted.groupBy("path")
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.countDistinct("record_key").alias("n_keys"),
                 F.min("publish_time").alias("first_publish_time"),
                 F.max("publish_time").alias("last_publish_time"))
            .where(F.col("n_messages") >= 2))


def latest_by_path(accepted: DataFrame) -> DataFrame:
    """The latest announcement per path: greatest publish_time, then partition, offset."""
    order = F.struct("publish_time", "partition_id", "record_offset")
    latest = F.max_by(F.struct("label", "record_key", "publish_time", "partition_id",
                               "record_offset"), order)
    return (accepted.groupBy("path").agg(latest.alias("m"))
            .select("path", "m.label", "m.record_key", "m.publish_time", "m.partition_id",
                    "m.record_offset"))


def missing_files(accepted: DataFrame, store: DataFrame) -> DataFrame:
    """Announced paths the store does not hold, with their message counts."""
    counts = accepted.groupBy("path").agg(F.count(F.lit(1)).alias("n_messages"))
    return counts.join(store.select("path"), "path", "left_anti")


def unannounced_files(listed: DataFrame, accepted: DataFrame) -> DataFrame:
    """Listed files no accepted message names."""
    return (listed.select("label", "path", "size")
            .join(accepted.select("path"), "path", "left_anti")
            .select("label", "path", "size"))


def label_mismatch(accepted: DataFrame) -> DataFrame:
    """Messages whose string mainClass differs from the folder in fileName."""
    folder = folder_label("path")
    return (accepted.where(F.col("label").isNotNull() & ~F.col("label").eqNullSafe(folder))
            .select("partition_id", "record_offset", "path",
                    F.col("label").alias("main_class"), folder.alias("folder_label")))


def arrival_span(accepted: DataFrame, index: DataFrame) -> DataFrame:
    """Per duplicate group of announced files: first and last first-announcement."""
    first_seen = accepted.groupBy("path").agg(F.min("publish_time").alias("first_t"))
    members = first_seen.join(index.where(F.col("readable")), "path")
    spans = (members.groupBy("size", "content_hash")
             .agg(F.count(F.lit(1)).alias("n_files"),
                  F.min("first_t").alias("first_announced"),
                  F.max("first_t").alias("last_first_announced"))
             .where(F.col("n_files") > 1))
    micros = F.unix_micros("last_first_announced") - F.unix_micros("first_announced")
    return spans.withColumn("span_seconds", F.floor(micros / F.lit(1_000_000)).cast("bigint"))

