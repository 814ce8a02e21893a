"""Listing the training set from the file store.

A *listed file* is a store row whose path is ``root/<label>/<name>`` (label
and name non-empty, no further '/') and ends with one of the suffixes.
Hidden, underscored, empty and unreadable files are listed; they are handled
by the grouping, not dropped here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samebytes.config import DEFAULT_ROOT, DEFAULT_SUFFIXES
from samebytes.functions.paths import (ends_with_any, file_extension, folder_label,
                                       label_below, two_levels_below, under_root)


def require_root(store: DataFrame, root: str = DEFAULT_ROOT) -> None:
    """Fail when no stored path lies below ``root``.

    The prefix test is pushed into the Parquet scan, and the check stops at
    the first match.
    """
    if store.where(under_root("path", root)).select("path").limit(1).count() == 0:
        raise FileNotFoundError(f"no stored file lies below the dataset root {root!r}")


def training_files(store: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Store rows two levels below ``root``, any suffix, with ``label`` and ``size``."""
    return (store.where(two_levels_below("path", root))
            .withColumn("label", label_below("path", root))
            .withColumn("size", F.col("length")))


def filter_by_extension(files: DataFrame, suffixes: Sequence[str] = DEFAULT_SUFFIXES) -> DataFrame:
    """Rows whose whole path ends with a suffix: case-sensitive, no implied dot."""
    return files.where(ends_with_any("path", suffixes))


def listed_files(store: DataFrame, root: str = DEFAULT_ROOT,
                 suffixes: Sequence[str] = DEFAULT_SUFFIXES) -> DataFrame:
    """The training files a scan lists: layout test plus suffix test."""
    return filter_by_extension(training_files(store, root), suffixes)


def scan_labeled_files(store: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """label, path, size of every file two levels below ``root``; fails on a missing root."""
    require_root(store, root)
    return training_files(store, root).select("label", "path", "size")


def label_from_path(store: DataFrame) -> DataFrame:
    """path and its parent folder name (null when the path has no '/')."""
    return store.select("path", folder_label("path").alias("label"))


def skipped_entries(store: DataFrame, root: str = DEFAULT_ROOT,
                    suffixes: Sequence[str] = DEFAULT_SUFFIXES) -> DataFrame:
    """Stored files a scan does not list, with the first reason that applies."""
    prefix = root.rstrip("/") + "/"
    rest = F.substring(F.col("path"), len(prefix) + 1, F.length("path"))
    slash = F.instr(rest, "/")
    name = F.substring(rest, slash + 1, F.length(rest))
    reason = (F.when(~under_root("path", root), F.lit("other_root"))
              .when(slash == 0, F.lit("root_file"))
              .when(F.instr(name, "/") > 0, F.lit("too_deep"))
              .when(~two_levels_below("path", root), F.lit("layout"))
              .when(~ends_with_any("path", suffixes), F.lit("suffix")))
    return (store.select("path", reason.alias("reason"), F.col("length").alias("size"))
            .where(F.col("reason").isNotNull()))


def extension_profile(store: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Files and bytes per (label, extension) two levels below ``root``, any suffix."""
    return (training_files(store, root)
            .groupBy("label", file_extension("path").alias("extension"))
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("n_bytes")))


def empty_and_unreadable(listed: DataFrame) -> DataFrame:
    """Listed files that are empty or whose content could not be read."""
    return (listed.where((F.col("size") == 0) | F.col("content").isNull())
            .select("label", "path", "size", F.col("content").isNotNull().alias("readable")))
