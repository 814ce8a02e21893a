"""The removal plan of a real directory tree, listed or announced.

Listing and sizing read only file metadata. Files whose size no other listed file shares cannot have a copy, so
only the shared-size candidates are opened and hashed, on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samebytes.config import DEFAULT_SUFFIXES, SUMMARY_TOPIC
from samebytes.functions.paths import folder_label, label_below
from samebytes.operators.groups import candidate_files, shared_sizes
from samebytes.operators.listing import listed_files
from samebytes.operators.manifest import split_announcements
from samebytes.operators.policy import REMOVE, removal_plan
from samebytes.plans.publishing import publish_summary, write_table
from samebytes.session import fresh_dir, materialize
from samebytes.sources.directory import file_sizes, hash_files, list_directory, local_root


def hashed_directory(spark: SparkSession, root: str,
                     suffixes: Sequence[str] = DEFAULT_SUFFIXES) -> DataFrame:
    """Shared-size candidates of the tree with label and digest, checkpointed."""
    root = local_root(root)
    files = listed_files(list_directory(spark, root), root, suffixes)
    meta = files.select("path", "size")
    candidates = meta.join(shared_sizes(meta).select("size"), "size", "left_semi")
    # A common size holds many files: spread them by path before they are read.
    hashed = hash_files(candidates.repartition("path")).withColumn("label", label_below("path", root))
    return materialize(hashed)


def dedup_directory(spark: SparkSession, root: str,
                    suffixes: Sequence[str] = DEFAULT_SUFFIXES) -> DataFrame:
    """size, path, label, verdict, action for every member of a duplicate group."""
    return removal_plan(hashed_directory(spark, root, suffixes)).drop("content_hash")


def dedup_announced(records: DataFrame, mount: str = "/", out_dir: str | None = None) -> DataFrame:
    """path, size, readable, label, verdict, action for every announced file.

    Announced paths are looked up below ``mount``. Files that share their size with another
    one are hashed; the rest are never opened. Rejected messages go to ``quarantine`` and
    the removal total to ``summary`` in ``out_dir``. No announced file is changed.
    """
    spark = records.sparkSession
    out_dir = out_dir or fresh_dir(spark, "dedup_announced")
    accepted, rejected = split_announcements(records)
    write_table(rejected, f"{out_dir}/quarantine")
    files = materialize(file_sizes(accepted.select("path").distinct(), mount))
    candidates = candidate_files(files.where("readable")).repartition("path")
    hashed = materialize(hash_files(candidates, mount).withColumn("label", folder_label("path")))
    decided = removal_plan(hashed).select("path", "verdict", "action")
    plan = write_table(files.withColumn("label", folder_label("path")).join(decided, "path", "left"), f"{out_dir}/plan")
    publish_summary(spark, plan.where(F.col("action") == REMOVE).count(), f"{out_dir}/summary", SUMMARY_TOPIC)
    return plan
