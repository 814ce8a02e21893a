"""Writing the deduplicated training set as a new folder tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samebytes.config import MAX_BROADCAST_ROWS
from samebytes.operators.groups import fingerprint
from samebytes.operators.policy import REMOVE, removal_plan
from samebytes.plans.common import listed
from samebytes.plans.dataset import GROUPS_SQL
from samebytes.session import fresh_dir, materialize
from samebytes.sources.directory import file_sizes, hash_files, local_root, write_files


def export_clean_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each readable file that the removal policy keeps to ``<out_dir>/files/<label>/<name>``,
    and account for every listed file.

    Returns path, label, outcome (written, removed or unreadable), and the size and SHA-256
    of what was written, read back from the new folder. ``out_dir`` must be new, on a
    mount that all executors share. The stored files stay as they are.
    """
    out_dir = local_root(out_dir or fresh_dir(spark, "export_clean_dataset"))
    files = listed(spark, data_dir).withColumn("target", F.concat("label", F.lit("/"), F.element_at(F.split("path", "/"), -1)))
    hashed = materialize(fingerprint(files, keep=["target"]))
    removed = materialize(removal_plan(hashed).where(F.col("action") == REMOVE).select("path"))
    # Few removals are dropped where the files are read; with many, the surviving bytes are shuffled once.
    marked = F.broadcast(removed) if removed.count() <= MAX_BROADCAST_ROWS else removed
    survivors = files.where(F.col("content").isNotNull()).join(marked, "path", "left_anti")
    written = materialize(write_files(survivors.select(F.col("target").alias("path"), "content"), f"{out_dir}/files", f"{out_dir}/unfinished"))

    back = hash_files(file_sizes(written, f"{out_dir}/files"), f"{out_dir}/files").select(
        F.col("path").alias("target"), F.col("size").alias("written_size"), F.col("content_hash").alias("written_hash"))
    outcome = F.when(~F.col("readable"), "unreadable").when(F.col("marked"), "removed").otherwise("written")
    report = materialize(hashed.join(removed.withColumn("marked", F.lit(True)), "path", "left").join(back, "target", "left")
                         .withColumn("outcome", outcome))
    damaged = report.where((F.col("outcome") == "written") & ~F.col("written_hash").eqNullSafe(F.col("content_hash"))).first()
    if damaged:
        raise OSError(f"not written as stored: {damaged['path']}")
    return report.select("path", "label", "outcome", "written_size", "written_hash")


EXPORT_CLEAN_DATASET_SQL = "WITH " + GROUPS_SQL.strip() + """,
outcomes AS (
  SELECT path, label, content, CASE WHEN content IS NULL THEN 'unreadable'
         WHEN path IN (SELECT path FROM plan WHERE action = 'remove') THEN 'removed' ELSE 'written' END AS outcome
  FROM listed
)
SELECT path, label, outcome, CASE WHEN outcome = 'written' THEN octet_length(content) END AS written_size,
       CASE WHEN outcome = 'written' THEN lower(sha256(content)) END AS written_hash
FROM outcomes
"""
