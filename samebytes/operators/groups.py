"""Size buckets and byte-identical groups.

Content is reduced to a SHA-256 digest in the same stage that scans it, so
file bytes never cross a shuffle; grouping keys are ``(size, content_hash)``.
Files with null content (unreadable) are in size buckets but in no group.

Two shapes are offered. The *array* shape (``paths``: sorted member list, one
row per group) is what reports and the group channel need. The *array-free*
shape (``group_stats``) keeps one row of counts per group and never gathers
the members of a group into one row, so hot groups stay cheap; the removal
plan is built from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samebytes.config import MAX_BROADCAST_ROWS
from samebytes.functions.codecs import content_digest
from samebytes.session import materialize

GROUP_KEY = ["size", "content_hash"]


def fingerprint(files: DataFrame, keep: Sequence[str] = (), digest=content_digest) -> DataFrame:
    """path, label, size, readable, content_hash (plus ``keep`` columns) -- the
    bytes are dropped here."""
    return files.select(
        "path", "label", "size",
        F.col("content").isNotNull().alias("readable"),
        digest("content").alias("content_hash"), *keep)


def size_buckets(files: DataFrame) -> DataFrame:
    """One row per size: sorted paths and their number. A path that comes twice counts once."""
    return (files.groupBy("size").agg(F.array_sort(F.collect_set("path")).alias("paths"))
            .withColumn("n_files", F.size("paths").cast("bigint")))


def keep_multi_member(collections: DataFrame) -> DataFrame:
    """Buckets or groups holding two or more paths."""
    return collections.where(F.col("n_files") > 1)


def shared_sizes(files: DataFrame) -> DataFrame:
    """Sizes held by two or more files, with their count (partial aggregation, no paths)."""
    return (files.groupBy("size").agg(F.count(F.lit(1)).alias("n_files"))
            .where(F.col("n_files") > 1))


def candidate_files(files: DataFrame) -> DataFrame:
    """size, path of files whose size another file shares (a semi-join, no arrays).

    Popular sizes (resized thumbnails) are hot keys; they are matched by a
    broadcast semi-join and only the other sizes are shuffled.
    """
    from samebytes.operators.skew import join_group_stats
    shared = materialize(shared_sizes(files))
    return join_group_stats(files, shared, ["size"], how="left_semi").select("size", "path")


def duplicate_groups(hashed: DataFrame) -> DataFrame:
    """size, content_hash, paths, n_files per group of two or more readable files.
    A path that comes twice is not its own duplicate."""
    return (hashed.where(F.col("readable"))
            .groupBy(*GROUP_KEY).agg(F.collect_set("path").alias("paths"), F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1)  # most files are alone: nothing to sort
            .select(*GROUP_KEY, F.array_sort("paths").alias("paths"), F.size("paths").cast("bigint").alias("n_files"))
            .where(F.col("n_files") > 1))


def group_stats(hashed: DataFrame) -> DataFrame:
    """Array-free statistics per group of two or more readable files (each path once).

    Columns: size, content_hash, n_files, n_labels, keeper (smallest path).
    One aggregate with one shuffle: the distinct labels of a group are
    gathered as a set, which is deduplicated inside each task before the
    shuffle and can never grow past the number of classes, whatever the size
    of the group. A null label counts as one class of its own.
    """
    return (hashed.where(F.col("readable"))
            .groupBy(*GROUP_KEY)
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.collect_set("label").alias("_labels"),
                 F.max(F.col("label").isNull().cast("int")).alias("_null_label"),
                 F.min("path").alias("keeper"))
            .where(F.col("n_files") > 1)
            .select(*GROUP_KEY, "n_files",
                    (F.size("_labels") + F.col("_null_label")).cast("bigint").alias("n_labels"),
                    "keeper"))


def verification_candidates(files: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS,
                            digest=content_digest) -> DataFrame:
    """Readable files with their bytes and digest, filtered map-side to those
    that can be in a group.

    Groups are found from digests alone first, without moving any bytes. The
    content scan is then filtered before its bytes reach a shuffle: to
    members of those groups when their keys fit a broadcast (checked by
    count), else to files of a shared size when those sizes fit one (eight
    bytes a key, so a far larger set), else not at all.
    """
    with_hash = (files.where(F.col("content").isNotNull())
                 .select("path", "label", "size", "content", digest("content").alias("content_hash")))
    shared = materialize(with_hash.select(*GROUP_KEY).groupBy(*GROUP_KEY)
                         .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(*GROUP_KEY))
    if shared.count() <= max_broadcast_rows:
        return with_hash.join(F.broadcast(shared), GROUP_KEY, "left_semi")
    sizes = materialize(shared.select("size").distinct())
    if sizes.count() <= 8 * max_broadcast_rows:
        return with_hash.join(F.broadcast(sizes), "size", "left_semi")
    return with_hash


def verified_duplicate_groups(files: DataFrame,
                              max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Groups confirmed on the full bytes: the content itself is a grouping key.

    The aggregate groups candidates (``verification_candidates``) on
    ``(size, content_hash, content)``, which compares the bytes, and merges
    equal contents inside each task first, so a hot content crosses the
    shuffle once per task, not once per file.
    """
    candidates = verification_candidates(files, max_broadcast_rows)
    return (candidates.groupBy("size", "content_hash", "content")
            .agg(F.array_sort(F.collect_list("path")).alias("paths"),
                 F.count(F.lit(1)).alias("n_files"))
            .where(F.col("n_files") > 1)
            .select("size", "content_hash", "paths", "n_files"))
